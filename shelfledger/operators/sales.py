"""Compute demand from point-of-sale (POS) sales and online order shipments."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from shelfledger.domain import DEMAND_TYPES
from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.functions.text import is_in
from shelfledger.functions.times import HOUR, micros_between

# A POS terminal may report up to two days late, and its clock may be up to an hour ahead.
HAS_PLAUSIBLE_TIME = (
    f"({micros_between('event_ts', 'ingest_ts')} BETWEEN {-HOUR} AND {48 * HOUR})"
)


def select_demand_events(events: DataFrame) -> DataFrame:
    """Filter valid ``events`` to sales and fulfillments, adding the absolute quantity as ``units``."""
    return with_columns(
        events.filter(is_in("event_type", DEMAND_TYPES)), units="abs(quantity_delta)"
    )


def aggregate_sliding_windows(
    demand_events: DataFrame,
    window_duration: str = "24 hours",
    slide_duration: str = "6 hours",
) -> DataFrame:
    """Aggregate the output of ``select_demand_events`` by SKU and sliding event-time window. Supports streaming."""
    window_totals = demand_events.groupBy(
        "sku", window("event_ts", window_duration, slide_duration)
    ).agg(*aliased_columns(events="count(*)", units="sum(units)"))
    return window_totals.selectExpr(
        "sku", "window.start AS window_start", "events", "units"
    )
