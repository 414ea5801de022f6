"""Availability lookups on current stock levels, and aggregations by sales channel and location."""

from pyspark.sql import DataFrame

from shelfledger.domain import COUNTERS
from shelfledger.functions.columns import with_columns, aliased_columns, sum_where
from shelfledger.functions.text import is_in, stock_key
from shelfledger.operators.fold import per_counter, with_derived_quantities
from shelfledger.operators.skew import skew_aware_left_join

CHANNELS = ("warehouse", "store", "online")

# The contribution of one stock level row to each of its SKU's totals.
_SKU_TOTAL_EXPRESSIONS = {
    "available_to_sell": "available_to_sell",
    "reserved": "reserved",
    "total_quantity": "total_quantity",
    "stock_keys": "1L",
    "keys_in_stock": "IF(available_to_sell > 0, 1L, 0L)",
}
SKU_TOTALS_SCHEMA = {"sku": "string", **dict.fromkeys(_SKU_TOTAL_EXPRESSIONS, "bigint")}


def check_requested_availability(requests: DataFrame, levels: DataFrame) -> DataFrame:
    """Look up each request's stock level and check whether it covers the requested quantity (default 1)."""
    level_cols = ["available_to_sell", "reserved", "total_quantity", "version"]
    keyed_requests = with_columns(requests, record_key=stock_key())
    joined_df = skew_aware_left_join(
        keyed_requests,
        levels.select("record_key", *level_cols),
        ["record_key"],
        row_id="lookup_id",
    )
    return joined_df.selectExpr(
        "lookup_id",
        "record_key",
        "version IS NOT NULL AS found",
        *level_cols,
        "coalesce(available_to_sell >= coalesce(wanted_qty, 1), false) AS can_fill",
    )


def aggregate_by_channel(levels: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each SKU's sellable units per channel and the location with the most sellable units."""
    channel_aggs = {
        f"{channel}_units": sum_where("available_to_sell", f"channel = '{channel}'")
        for channel in CHANNELS
    }
    best_location_expr = "min(struct(-available_to_sell, location_id)) FILTER (WHERE available_to_sell > 0)"
    joined_df = levels.join(
        locations.select("location_id", "channel"), "location_id", "left"
    )
    return joined_df.groupBy("sku").agg(
        *aliased_columns(
            **channel_aggs,
            other_units=sum_where(
                "available_to_sell", f"NOT {is_in('channel', CHANNELS)}"
            ),
            reserved="sum(reserved)",
            total_quantity="sum(total_quantity)",
            empty_keys="count_if(available_to_sell = 0)",
            best_location_id=f"({best_location_expr}).location_id",
        )
    )


def rollup_by_location(levels: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up stock totals by location, region, channel and overall; ``grain`` identifies the aggregation level."""
    rollup_cols = ["channel", "region", "location_id"]
    metric_aggs = {
        "stock_keys": "count(sku)",
        "empty_keys": "count_if(on_hand = 0)",
        "skus": "count(DISTINCT sku)",
        **{counter: f"coalesce(sum({counter}), 0)" for counter in COUNTERS},
    }
    grain_expr = "CASE grouping_id() WHEN 0 THEN 'location' WHEN 1 THEN 'region' WHEN 3 THEN 'channel' ELSE 'total' END"
    joined_df = levels.join(locations.select(*rollup_cols), "location_id", "left")
    # A rollup of empty input has no grand total. Add an all-null row, which every metric ignores, to force one.
    padded_df = joined_df.unionByName(
        levels.sparkSession.sql("SELECT NULL AS sku"), allowMissingColumns=True
    )
    totals = padded_df.rollup(*rollup_cols).agg(
        *aliased_columns(grain=grain_expr, **metric_aggs)
    )
    return totals.filter("stock_keys > 0 OR grain = 'total'").select(
        "grain", *rollup_cols, *metric_aggs
    )


def compute_sku_total_deltas(levels: DataFrame) -> DataFrame:
    """Compute the change in each SKU's totals from updated ``levels``.

    Each row carries its previous values in ``<counter>_before`` columns, which are null for a new key.
    """

    def select_contributions(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(
            "sku",
            *(
                f"{sign} * {sql} AS {name}"
                for name, sql in _SKU_TOTAL_EXPRESSIONS.items()
            ),
        )

    previous_levels = with_columns(
        levels.filter("on_hand_before IS NOT NULL"),
        **per_counter("{counter}", "{counter}_before"),
    )
    contributions = select_contributions(
        with_derived_quantities(previous_levels), -1
    ).unionByName(select_contributions(levels, +1))
    return contributions.groupBy("sku").agg(
        *aliased_columns(**{name: f"sum({name})" for name in _SKU_TOTAL_EXPRESSIONS})
    )
