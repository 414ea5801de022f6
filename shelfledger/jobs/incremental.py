"""Scheduled job that incrementally updates stock levels with the events added since its last run."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import LEVEL_SCHEMA, REJECTED_EVENT_SCHEMA
from shelfledger.operators.event_log import EventLog
from shelfledger.operators.fold import (
    advance_levels,
    summarize_events,
    with_derived_quantities,
)
from shelfledger.session import cached
from shelfledger.sources.stores import BatchLog, KeyedTable
from shelfledger.sources.tables import INVENTORY_EVENTS, STOCK_SNAPSHOT


def apply_new_events(
    spark: SparkSession,
    events_path: str,
    levels_path: str,
    rejects_path: str,
    snapshot_path: str | None = None,
    through_seq: int | None = None,
) -> DataFrame:
    """Apply unprocessed events to the stock level table, up to ``through_seq`` or the end of the log.

    A new table is initialized from ``snapshot_path``, if given. Each run commits its rejects and the
    sequence range it covers before committing its levels. If it fails between the two commits, the
    next run completes that same range first, so no event is applied or rejected twice.
    """
    events = INVENTORY_EVENTS.read(spark, events_path)
    levels = KeyedTable(spark, levels_path, LEVEL_SCHEMA, ["record_key"])
    rejects = BatchLog(spark, rejects_path, REJECTED_EVENT_SCHEMA)
    if snapshot_path is not None:
        levels.open_with(
            with_derived_quantities(STOCK_SNAPSHOT.read(spark, snapshot_path))
        )

    if rejects.has(levels.next_id()):
        _apply_events_through_seq(
            rejects.notes(levels.next_id())["through_seq"], events, levels, rejects
        )
    events_in_range = (
        events if through_seq is None else events.filter(events.seq <= through_seq)
    )
    (last_seq,) = events_in_range.selectExpr("max(seq)").first()
    if last_seq is not None:
        _apply_events_through_seq(last_seq, events, levels, rejects)
    return levels.read()


def _apply_events_through_seq(
    through_seq: int, events: DataFrame, levels: KeyedTable, rejects: BatchLog
) -> None:
    batch_id = levels.next_id()
    applied_seq = levels.notes(batch_id - 1).get("through_seq")
    pending_events = events.filter(events.seq <= through_seq)
    if applied_seq is not None:
        if applied_seq >= through_seq:
            return
        pending_events = pending_events.filter(events.seq > applied_seq)

    log = EventLog(pending_events)
    progress = {"through_seq": through_seq}
    rejects.append(batch_id, log.rejects, progress)
    with cached(summarize_events(log.events, log.groups, log.sums)) as summaries:
        levels.merge(
            batch_id,
            advance_levels(levels.read(keys_of=summaries), summaries),
            notes=progress,
        )
