"""Opt-in deduplication and duplicate detection by event id. Stock levels count duplicate events by default."""

from collections.abc import Iterable

from pyspark.sql import DataFrame

from shelfledger.functions.columns import aliased_columns, struct_of
from shelfledger.functions.text import is_in


def deduplicate_events(
    events: DataFrame, columns: Iterable[str], event_types: Iterable[str] | None = None
) -> DataFrame:
    """Return the first occurrence of each ``event_id`` with its ``seq``, ``columns`` and number of ``copies``.

    If ``event_types`` is given, only ids whose first occurrence has one of those types are returned. Events
    of other types still take part in deduplication, but their ``columns`` are not shuffled.
    """
    content_expr = struct_of(
        column for column in columns if column not in ("event_id", "seq")
    )
    if event_types is not None:
        content_expr = f"IF({is_in('event_type', event_types)}, {content_expr}, NULL)"
    projected_df = events.selectExpr("event_id", "seq", f"{content_expr} AS content")
    deduplicated_df = projected_df.groupBy("event_id").agg(
        *aliased_columns(
            content="min_by(content, seq)", seq="min(seq)", copies="count(*)"
        )
    )
    return deduplicated_df.filter("content IS NOT NULL").selectExpr(
        "event_id", "seq", "content.*", "copies"
    )


def find_duplicate_ids(events: DataFrame) -> DataFrame:
    """Return event ids that occur more than once, flagging those whose duplicates differ in their effect on stock."""
    variants = events.groupBy(
        "event_id", "record_key", "event_type", "sku", "location_id", "quantity_delta"
    ).agg(
        *aliased_columns(
            copies="count(*)",
            first_seq="min(seq)",
            last_seq="max(seq)",
            earliest="min(unix_micros(ingest_ts))",
            latest="max(unix_micros(ingest_ts))",
        )
    )
    id_stats = variants.groupBy("event_id").agg(
        *aliased_columns(
            copies="sum(copies)",
            variants="count(*)",
            conflicting="count(*) > 1",
            first_seq="min(first_seq)",
            last_seq="max(last_seq)",
            span_micros="max(latest) - min(earliest)",
        )
    )
    return id_stats.filter("copies > 1")
