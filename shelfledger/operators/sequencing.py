"""Analyze the ordering of valid events: record timestamps, late arrivals and traces."""

from pyspark.sql import DataFrame

from shelfledger.functions.columns import aliased_columns
from shelfledger.functions.text import has_text
from shelfledger.functions.times import MILLISECOND, micros_between, period_index
from shelfledger.operators import running
from shelfledger.operators.running import OrderedGroups
from shelfledger.operators.validation import IS_VALID


def split_by_record_time(raw_events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split valid events into those with non-negative and those with negative record timestamps.

    The record timestamp is the event time (or ingest time, if missing) in epoch milliseconds. Message logs
    reject negative values. ``key_time_ms``, the timestamp of the key's published level, is the running maximum.
    """
    with_record_time = raw_events.filter(IS_VALID).select(
        "seq",
        "record_key",
        *aliased_columns(
            record_ms=period_index("coalesce(event_ts, ingest_ts)", MILLISECOND),
            from_sender="event_ts IS NOT NULL",
        ),
    )
    publishable = with_record_time.filter("record_ms >= 0")
    with_key_time = OrderedGroups(raw_events).running(
        publishable, key_time_ms=running.running_max("record_ms")
    )
    return with_key_time, with_record_time.filter("record_ms < 0")


def late_events(events: DataFrame, groups: OrderedGroups) -> DataFrame:
    """Return out-of-order events, whose event time is earlier than that of the previous event for the same key."""
    with_previous = groups.running(
        events, earlier=running.previous_non_null("struct(seq, event_ts)")
    )
    return with_previous.filter("event_ts < earlier.event_ts").select(
        "seq",
        "record_key",
        "source_system",
        "event_ts",
        *aliased_columns(
            previous_seq="earlier.seq",
            behind_micros=micros_between("event_ts", "earlier.event_ts"),
            delay_micros=micros_between("event_ts", "ingest_ts"),
        ),
    )


def build_event_traces(events: DataFrame) -> DataFrame:
    """Build a trace for each correlation ID (order, ticket or transfer), with one numbered row per event."""
    correlated_events = events.filter(has_text("correlation_id"))
    steps = OrderedGroups(correlated_events, keys=["correlation_id"]).running(
        correlated_events,
        step=running.total("1L"),
        trace_length=running.group_total("1L"),
        earlier=running.previous_non_null("struct(seq, event_ts)"),
    )
    return steps.select(
        "seq",
        "correlation_id",
        "step",
        "trace_length",
        "record_key",
        "event_type",
        "quantity_delta",
        *aliased_columns(
            previous_seq="earlier.seq",
            gap_micros=micros_between("earlier.event_ts", "event_ts"),
        ),
    )
