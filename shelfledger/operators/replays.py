"""Replay the event log under alternative rules and measure drift against the default stock levels."""

from pyspark.sql import DataFrame

from shelfledger.domain import COUNTERS, LEVEL_SCHEMA
from shelfledger.functions.columns import aliased_columns
from shelfledger.operators import running
from shelfledger.operators.dedup import deduplicate_events
from shelfledger.operators.event_log import EventLog
from shelfledger.operators.fold import (
    INPUT_COLUMNS,
    per_counter,
    stock_levels,
    with_deltas,
)
from shelfledger.operators.running import OrderedGroups
from shelfledger.operators.validation import rekey_events, with_defaults


def replay_by_derived_key(raw_events: DataFrame) -> DataFrame:
    """Compute levels from the unvalidated log after rekeying each event by its SKU and location."""
    return stock_levels(
        rekey_events(raw_events), rekeyed_events="IF(sent_key <=> record_key, 0L, 1L)"
    )


def replay_deduplicated(log: EventLog) -> DataFrame:
    """Compute levels after deduplicating by event ID. Drift is the default value minus the deduplicated value."""
    deduplicated_levels = stock_levels(
        deduplicate_events(log.events, INPUT_COLUMNS), log.groups
    )
    default_levels = log.levels().selectExpr(
        "record_key", "struct(version, on_hand, reserved) AS with_repeats"
    )
    return deduplicated_levels.join(default_levels, "record_key").select(
        *LEVEL_SCHEMA,
        *aliased_columns(
            dropped_events="with_repeats.version - version",
            on_hand_drift="with_repeats.on_hand - on_hand",
            reserved_drift="with_repeats.reserved - reserved",
        ),
    )


def replay_in_event_time_order(log: EventLog) -> DataFrame:
    """Compute counters in event-time order. Drift is the arrival-order value minus the event-time value."""
    events = with_deltas(log.events)
    event_time_groups = OrderedGroups(
        with_defaults(log.logged), order=["unix_micros(event_ts)", "seq"]
    )
    for ordering, groups in {"arrival": log.groups, "clock": event_time_groups}.items():
        running_totals = {
            f"{ordering}_{counter}": running.total(f"d_{counter}")
            for counter in COUNTERS
        }
        events = groups.running(
            events, **running_totals, **{f"{ordering}_rank": running.total("1L")}
        )
    # A counter's final value is the order-independent sum of its deltas minus the minimum running sum, if negative.
    return events.groupBy("record_key").agg(
        *aliased_columns(
            **per_counter(
                "{counter}", "sum(d_{counter}) - least(0, min(clock_{counter}))"
            ),
            **per_counter(
                "{counter}_drift",
                "least(0, min(clock_{counter})) - least(0, min(arrival_{counter}))",
            ),
            displaced_events="count_if(arrival_rank != clock_rank)",
        )
    )
