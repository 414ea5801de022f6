"""Transfers between locations. A transfer consists of the dispatches and arrivals sharing a correlation id and SKU."""

from pyspark.sql import Column, DataFrame

from shelfledger.domain import TRANSFER_TYPES
from shelfledger.functions.columns import with_columns, aliased_columns, sum_where
from shelfledger.functions.times import floor_div, utc_date
from shelfledger.operators.dedup import deduplicate_events
from shelfledger.operators.history import carried_forward
from shelfledger.operators.validation import is_correlated_event

TRANSFER_KEY = ["correlation_id", "sku"]
LEG_COLUMNS = (
    *TRANSFER_KEY,
    "event_type",
    "location_id",
    "quantity_delta",
    "event_ts",
    "ingest_ts",
)

IS_DISPATCH = "event_type = 'TRANSFER_OUT'"
IS_ARRIVAL = "event_type = 'TRANSFER_IN'"


def deduplicate_transfer_legs(events: DataFrame) -> DataFrame:
    """Return the deduplicated dispatch and arrival events that have a correlation id."""
    return deduplicate_events(events, LEG_COLUMNS, TRANSFER_TYPES).filter(
        is_correlated_event(TRANSFER_TYPES)
    )


def reconcile_transfers(legs: DataFrame) -> DataFrame:
    """Compare sent and received units per transfer. Locations and timestamps come from each side's first leg."""

    def first_value_where(column: str, condition: str) -> str:
        return f"min_by({column}, seq) FILTER (WHERE {condition})"

    totals = legs.groupBy(*TRANSFER_KEY).agg(
        *aliased_columns(
            origin=first_value_where("location_id", IS_DISPATCH),
            destination=first_value_where("location_id", IS_ARRIVAL),
            sent=sum_where("abs(quantity_delta)", IS_DISPATCH),
            received=sum_where("quantity_delta", IS_ARRIVAL),
            sent_ts=first_value_where("event_ts", IS_DISPATCH),
            arrived_ts=first_value_where("event_ts", IS_ARRIVAL),
        )
    )
    status_expr = """
        CASE WHEN origin IS NULL THEN 'no_dispatch'
             WHEN destination IS NULL THEN 'open'
             WHEN received < sent THEN 'short'
             WHEN received > sent THEN 'over'
             ELSE 'matched' END"""
    return with_columns(totals, status=status_expr)


def compute_daily_in_transit(legs: DataFrame, now: Column) -> DataFrame:
    """Compute the units in transit and the number of open transfers per SKU and day, up to ``now``.

    Each transfer contributes only the days on which its open quantity changes. These deltas are
    summed per SKU before missing days are forward-filled, and every window runs over one row per day.
    """
    daily_net = (
        with_columns(legs, active_day=utc_date("ingest_ts"))
        .groupBy(*TRANSFER_KEY, "active_day")
        .agg(
            *aliased_columns(
                net=f"sum(IF({IS_DISPATCH}, abs(quantity_delta), -quantity_delta))"
            )
        )
    )
    balances = with_columns(
        daily_net,
        balance="sum(net) OVER (PARTITION BY correlation_id, sku ORDER BY active_day)",
    )
    deltas = balances.groupBy("sku", "active_day").agg(
        *aliased_columns(
            unit_change="sum(greatest(balance, 0) - greatest(balance - net, 0))",
            transfer_change="count_if(balance > 0) - count_if(balance - net > 0)",
        )
    )
    sku_window = "OVER (PARTITION BY sku ORDER BY active_day)"
    running_totals = with_columns(
        deltas,
        units=f"sum(unit_change) {sku_window}",
        open_transfers=f"sum(transfer_change) {sku_window}",
    )
    in_transit = carried_forward(running_totals, "sku", now).filter(
        "open_transfers > 0"
    )
    return in_transit.select("sku", "stock_day", "units", "open_transfers")


def join_transfer_legs(
    dispatches: DataFrame,
    arrivals: DataFrame,
    early_micros: int,
    late_micros: int,
    salt_count: int,
) -> DataFrame:
    """Range-join each dispatch to its transfer's arrivals from ``early_micros`` before to ``late_micros`` after it.

    Dispatches need ``out_seq`` and ``out_micros``, arrivals ``in_seq`` and ``in_micros``; both may be streams.
    Time is bucketed by the length of that range, so a dispatch is only compared with arrivals in two buckets.
    Each transfer is salted over a ``salt_count`` by ``salt_count`` grid. A dispatch is replicated across one row
    and an arrival across one column, so each pair matches exactly once and skew on either side is spread out.
    """
    bucket_micros = early_micros + late_micros + 1
    first_bucket = floor_div(f"(out_micros - {early_micros})", bucket_micros)
    outbound = with_columns(
        dispatches, period=f"explode(array({first_bucket}, {first_bucket} + 1))"
    )
    inbound = with_columns(arrivals, period=floor_div("in_micros", bucket_micros))

    all_salts_expr = f"explode(sequence(0, {salt_count - 1}))"
    outbound = with_columns(
        outbound, out_salt=f"pmod(hash(out_seq), {salt_count})", in_salt=all_salts_expr
    )
    inbound = with_columns(
        inbound, in_salt=f"pmod(hash(in_seq), {salt_count})", out_salt=all_salts_expr
    )
    bucket_keys = ["period", "out_salt", "in_salt"]
    pairs = outbound.join(inbound, [*TRANSFER_KEY, *bucket_keys]).drop(*bucket_keys)
    return pairs.filter(
        f"in_micros - out_micros >= {-early_micros} AND in_micros - out_micros <= {late_micros}"
    )
