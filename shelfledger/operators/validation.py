"""Validation rules that events must pass to affect stock, and the reject reasons for those that fail."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfledger.domain import EVENT_TYPES
from shelfledger.functions.columns import with_columns
from shelfledger.functions.text import has_text, is_in, stock_key

# Maps each reject reason to the condition an event must satisfy, in evaluation order.
CONTENT_CHECKS = {
    "eventId": has_text("event_id"),
    "sku": has_text("sku"),
    "locationId": has_text("location_id"),
    "eventType": is_in("event_type", EVENT_TYPES),
}
CHECKS = {**CONTENT_CHECKS, "key": "(record_key IS NOT NULL)"}


def _combine_checks(checks: Mapping[str, str]) -> str:
    return f"({' AND '.join(checks.values())})"


IS_VALID = _combine_checks(CHECKS)
REJECT_REASON = f"CASE {' '.join(f'WHEN NOT {check} THEN {reason!r}' for reason, check in CHECKS.items())} END"


def with_defaults(events: DataFrame) -> DataFrame:
    """Default a null quantity to 0 and a null event time to the ingest time."""
    return with_columns(
        events,
        quantity_delta="coalesce(quantity_delta, 0)",
        event_ts="coalesce(event_ts, ingest_ts)",
    )


def filter_valid_events(events: DataFrame) -> DataFrame:
    """Return the events that pass every check, with defaults applied."""
    return with_defaults(events.filter(IS_VALID))


def rejected(events: DataFrame) -> DataFrame:
    """Return the invalid events unchanged, adding the first failed check as ``reject_reason``."""
    return with_columns(events.filter(f"NOT {IS_VALID}"), reject_reason=REJECT_REASON)


def rekey_events(events: DataFrame) -> DataFrame:
    """Return the events that pass the content checks, rekeyed by their SKU and location.

    ``sent_key`` preserves the original key, which may be null or incorrect.
    """
    valid_events = with_defaults(events.filter(_combine_checks(CONTENT_CHECKS)))
    return with_columns(valid_events, sent_key="record_key", record_key=stock_key())


def is_correlated_event(event_types: tuple[str, ...]) -> str:
    """Return a SQL predicate matching events of the given types that have an order or transfer correlation id."""
    return f"{is_in('event_type', event_types)} AND {has_text('correlation_id')}"
