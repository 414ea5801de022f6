"""Match customer returns to purchases. A purchase is all sales and shipments sharing a SKU and correlation ID."""

from pyspark.sql import DataFrame

from shelfledger.domain import DEMAND_TYPES
from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.functions.text import has_text
from shelfledger.operators import running
from shelfledger.operators.dedup import deduplicate_events
from shelfledger.operators.running import OrderedGroups
from shelfledger.operators.skew import skew_aware_left_join
from shelfledger.operators.validation import is_correlated_event
from shelfledger.session import checkpoint_dataframe

PURCHASE_KEY = ["correlation_id", "sku"]


def match_returns_to_purchases(events: DataFrame) -> DataFrame:
    """Deduplicate events and join each return to its purchase, adding cumulative returned units and a ``status``."""
    columns = [
        *PURCHASE_KEY,
        "record_key",
        "event_type",
        "location_id",
        "quantity_delta",
    ]
    deduplicated = checkpoint_dataframe(
        deduplicate_events(events, columns, ["RETURN", *DEMAND_TYPES])
    )
    purchase_aggs = aliased_columns(
        sale_seq="min(seq)",
        sale_location_id="min_by(location_id, seq)",
        sold_units="sum(abs(quantity_delta))",
    )
    purchases = (
        deduplicated.filter(is_correlated_event(DEMAND_TYPES))
        .groupBy(*PURCHASE_KEY)
        .agg(*purchase_aggs)
    )
    # Give each unmatched return its own group, so the many returns without a reference do not form a hot key.
    joined = skew_aware_left_join(
        deduplicated.filter("event_type = 'RETURN'"),
        purchases,
        PURCHASE_KEY,
        row_id="seq",
    )
    returns = checkpoint_dataframe(
        with_columns(joined, purchase="coalesce(sale_seq, seq)")
    )
    cumulative_returns = OrderedGroups(returns, ["purchase"]).running(
        returns, so_far=running.total("quantity_delta")
    )
    status_expr = f"""
        CASE WHEN NOT {has_text("correlation_id")} THEN 'no_reference'
             WHEN sale_seq IS NULL THEN 'no_sale'
             WHEN so_far > sold_units THEN 'excess'
             ELSE 'matched' END"""
    return cumulative_returns.select(
        "seq",
        "record_key",
        *aliased_columns(returned_units="quantity_delta"),
        "sale_seq",
        "sale_location_id",
        "sold_units",
        *aliased_columns(
            returned_so_far="IF(sale_seq IS NULL, NULL, so_far)", status=status_expr
        ),
    )
