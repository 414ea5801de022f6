"""Inventory efficiency metrics: days of cover, turnover and stock age."""

from pyspark.sql import Column, DataFrame

from shelfledger.domain import DEMAND_TYPES
from shelfledger.functions.columns import with_columns, aliased_columns, sum_where
from shelfledger.functions.text import is_in
from shelfledger.functions.times import DAY, micros_between, utc_date
from shelfledger.operators import running
from shelfledger.operators.dedup import deduplicate_events
from shelfledger.operators.running import OrderedGroups

OUTFLOW_TYPES = (*DEMAND_TYPES, "TRANSFER_OUT")
OUTFLOW_DAYS = 28


def compute_recent_outflows(
    events: DataFrame, now: Column, window_days: int = OUTFLOW_DAYS
) -> DataFrame:
    """Sum the deduplicated ``outflow`` per key over the last ``window_days``, omitting keys with no outflow events."""
    outflow_events = deduplicate_events(
        events, ["record_key", "quantity_delta", "ingest_ts"], OUTFLOW_TYPES
    )
    recent_events = outflow_events.withColumn("now", now).filter(
        f"{micros_between('ingest_ts', 'now')} < {window_days * DAY}"
    )
    return recent_events.groupBy("record_key").agg(
        *aliased_columns(outflow="sum(abs(quantity_delta))")
    )


def days_of_cover(
    levels: DataFrame,
    events: DataFrame,
    now: Column,
    window_days: int = OUTFLOW_DAYS,
    low_cover_days: int = 7,
) -> DataFrame:
    """Compute days of cover for each stock level from its deduplicated outflow over the last ``window_days``."""
    outflows = compute_recent_outflows(events, now, window_days)
    cover_df = levels.join(outflows, "record_key", "left").select(
        "record_key",
        "available_to_sell",
        *aliased_columns(
            outflow="coalesce(outflow, 0)",
            cover_days=f"try_divide(available_to_sell * {window_days}D, outflow)",
        ),
    )
    status_expr = f"""
        CASE WHEN available_to_sell = 0 THEN 'out'
             WHEN outflow = 0 THEN 'dead'
             WHEN cover_days < {low_cover_days} THEN 'low'
             ELSE 'ok' END"""
    return with_columns(cover_df, status=status_expr)


def compute_turnover(ledger: DataFrame, now: Column) -> DataFrame:
    """Compute each key's time-weighted average stock, in-stock share and turnover from its first event to ``now``."""
    intervals = with_columns(
        ledger.withColumn("now", now),
        micros=micros_between("posted_ts", "coalesce(superseded_ts, now)"),
    )
    # Use DECIMAL because units times microseconds can overflow 64 bits within days.
    unit_micros = "CAST(sum(CAST(on_hand AS DECIMAL(19, 0)) * micros) AS DOUBLE)"
    key_metrics = intervals.groupBy("record_key").agg(
        *aliased_columns(
            average_on_hand=f"try_divide({unit_micros}, sum(micros))",
            in_stock_share=f"try_divide({sum_where('micros', 'on_hand > 0')}, sum(micros))",
            units_sold=sum_where(
                "abs(quantity_delta)", is_in("event_type", DEMAND_TYPES)
            ),
        )
    )
    return with_columns(key_metrics, turnover="try_divide(units_sold, average_on_hand)")


def compute_fifo_layers(
    ledger: DataFrame, groups: OrderedGroups, now: Column
) -> DataFrame:
    """Return the FIFO inventory layers that make up the stock on hand.

    Outflows consume the oldest inflows first, so a layer's remaining quantity is the amount by which
    cumulative inflow exceeds the key's total outflow, capped at the layer's original quantity.
    """
    changes = with_columns(
        ledger.filter("on_hand != on_hand_before"),
        added_ts="posted_ts",
        added_units="greatest(on_hand - on_hand_before, 0)",
        taken_units="greatest(on_hand_before - on_hand, 0)",
    )
    running_totals = groups.running(
        changes,
        arrived=running.total("added_units"),
        gone=running.group_total("taken_units"),
    )
    layers = running_totals.filter("added_units > 0 AND arrived > gone").withColumn(
        "now", now
    )
    return layers.select(
        "seq",
        "record_key",
        "added_ts",
        "added_units",
        *aliased_columns(
            remaining_units="least(added_units, arrived - gone)",
            age_days=f"date_diff({utc_date('now')}, {utc_date('added_ts')})",
        ),
    )
