"""Analyze each SKU's transfer graph, where nodes are locations and edges are transfers."""

from pyspark.sql import DataFrame

from shelfledger.domain import DEMAND_TYPES, TRANSFER_TYPES
from shelfledger.functions.columns import with_columns, aliased_columns, sum_where
from shelfledger.functions.text import is_in, stock_key
from shelfledger.operators.dedup import deduplicate_events
from shelfledger.operators.propagation import NODE_KEY, propagate_min_labels
from shelfledger.operators.skew import skew_aware_left_join
from shelfledger.operators.transfers import (
    LEG_COLUMNS,
    deduplicate_transfer_legs,
    reconcile_transfers,
)
from shelfledger.operators.validation import is_correlated_event
from shelfledger.session import checkpoint_dataframe


def find_stock_pools(events: DataFrame, levels: DataFrame) -> DataFrame:
    """Find the connected components (stock pools) of each SKU's transfer graph, with their size and available stock."""
    bidirectional_expr = "inline(array(struct(origin, destination), struct(destination AS origin, origin AS destination)))"
    edges = checkpoint_dataframe(
        _build_transfer_edges(deduplicate_transfer_legs(events))
        .selectExpr("sku", bidirectional_expr)
        .distinct()
    )
    seeds = edges.selectExpr(
        "sku", "origin AS location_id", "origin AS label"
    ).distinct()
    members = propagate_min_labels(seeds, edges, offer="label").withColumnRenamed(
        "label", "pool_id"
    )

    member_levels = with_columns(members, record_key=stock_key()).join(
        levels.select("record_key", "available_to_sell"), "record_key", "left"
    )
    pool_totals = member_levels.groupBy("sku", "pool_id").agg(
        *aliased_columns(
            pool_size="count(*)", pool_available="coalesce(sum(available_to_sell), 0)"
        )
    )
    enriched = skew_aware_left_join(
        members, pool_totals, ["sku", "pool_id"], row_id="location_id"
    )
    return enriched.select(*NODE_KEY, "pool_id", "pool_size", "pool_available")


def compute_hops_from_supply(events: DataFrame) -> DataFrame:
    """Compute the shortest path length, in transfers, to each location from one with a supplier receipt of the SKU."""
    movements = checkpoint_dataframe(
        deduplicate_events(events, LEG_COLUMNS, ["RECEIPT", *TRANSFER_TYPES])
    )
    edges = checkpoint_dataframe(
        _build_transfer_edges(movements)
        .select("sku", "origin", "destination")
        .distinct()
    )
    sources = movements.filter("event_type = 'RECEIPT'").select(*NODE_KEY).distinct()
    seeds = with_columns(sources, label="struct(0 AS hops, location_id AS source)")
    reachable = propagate_min_labels(
        seeds, edges, offer="struct(label.hops + 1 AS hops, label.source AS source)"
    )

    nodes = edges.selectExpr(
        "sku", "explode(array(origin, destination)) AS location_id"
    ).distinct()
    return nodes.join(reachable, NODE_KEY, "full").selectExpr(
        *NODE_KEY, "label.hops", "label.source AS source_location_id"
    )


def trace_recall_exposure(events: DataFrame) -> DataFrame:
    """Find the locations each SKU's first receipt could have reached, with earliest exposure time and units sold since.

    A transfer propagates exposure only if it was sent at or after its origin's exposure time.
    """
    movements = checkpoint_dataframe(
        deduplicate_events(
            events, LEG_COLUMNS, ["RECEIPT", *TRANSFER_TYPES, *DEMAND_TYPES]
        )
    )
    valid_transfers = _build_transfer_edges(movements).filter("arrived_ts >= sent_ts")
    edges = checkpoint_dataframe(
        valid_transfers.select("sku", "origin", "destination", "sent_ts", "arrived_ts")
    )
    receipts = movements.filter("event_type = 'RECEIPT'")
    seed_label_expr = "struct(min_by(event_ts, seq) AS since, false AS passed_on)"
    seeds = receipts.groupBy("sku").agg(
        *aliased_columns(location_id="min_by(location_id, seq)", label=seed_label_expr)
    )
    message_expr = "IF(label.since <= sent_ts, struct(arrived_ts AS since, true AS passed_on), NULL)"
    exposed = propagate_min_labels(seeds, edges, message_expr).selectExpr(
        *NODE_KEY, "label.since AS exposed_ts", "NOT label.passed_on AS is_origin"
    )

    sales = skew_aware_left_join(
        movements.filter(is_in("event_type", DEMAND_TYPES)),
        exposed,
        NODE_KEY,
        row_id="seq",
    )
    sales_totals = sales.groupBy(*NODE_KEY).agg(
        *aliased_columns(
            units_sold_since=sum_where("abs(quantity_delta)", "event_ts >= exposed_ts")
        )
    )
    return exposed.join(sales_totals, NODE_KEY, "left").fillna(0, "units_sold_since")


def _build_transfer_edges(movements: DataFrame) -> DataFrame:
    """Return reconciled transfers that have both an origin and a destination."""
    transfers = reconcile_transfers(
        movements.filter(is_correlated_event(TRANSFER_TYPES))
    )
    return transfers.filter("origin IS NOT NULL AND destination IS NOT NULL")
