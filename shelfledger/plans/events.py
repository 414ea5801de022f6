"""Queries that read, decode, validate and order events."""

import logging

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import COUNTERS, EVENT_BODY_SCHEMA, LOGGED_EVENT_SCHEMA
from shelfledger.functions.times import DAY
from shelfledger.jobs import corrections, intake, levels, upkeep
from shelfledger.operators import codec, dedup, fold, sequencing, validation
from shelfledger.plans.inputs import load_event_log
from shelfledger.session import make_scratch_path
from shelfledger.sources.tables import EVENT_MESSAGES, INVENTORY_EVENTS

logger = logging.getLogger(__name__)


def canonical_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full event log in its declared schema, with a reject reason that is null for valid rows."""
    return INVENTORY_EVENTS.load(spark, data_dir).selectExpr(
        "*", f"{validation.REJECT_REASON} AS reject_reason"
    )


def decoded_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON message into typed columns, with a status that flags malformed messages."""
    decoded = codec.decode_events(EVENT_MESSAGES.load(spark, data_dir))
    return decoded.selectExpr(
        "seq", "record_key", "status", *EVENT_BODY_SCHEMA, "ingest_ts"
    )


def valid_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid events with defaults applied. All stock metrics are computed from these."""
    return load_event_log(spark, data_dir).events.selectExpr(*LOGGED_EVENT_SCHEMA)


def keyed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey events with valid content by SKU and location, keeping the original key as ``sent_key``."""
    return validation.rekey_events(INVENTORY_EVENTS.load(spark, data_dir)).selectExpr(
        *LOGGED_EVENT_SCHEMA, "sent_key"
    )


def dlq_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dead-letter table: each invalid event as received, with its first failed check."""
    return levels.store_rejects(
        spark, INVENTORY_EVENTS.path(data_dir), make_scratch_path(spark, "rejects")
    )


def dead_letter_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair rejected events and report each outcome: superseded by a valid copy, repaired, duplicate or unrepairable."""
    return corrections.repair_rejects(
        spark,
        INVENTORY_EVENTS.path(data_dir),
        make_scratch_path(spark, "repaired"),
        make_scratch_path(spark, "quarantine"),
    )


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by event id, keeping the first arrival and counting its valid copies."""
    return dedup.deduplicate_events(
        valid_events(spark, data_dir), LOGGED_EVENT_SCHEMA
    ).selectExpr(*LOGGED_EVENT_SCHEMA, "copies")


def event_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid event's deltas to the three counters, before the counters are clamped at zero."""
    delta_columns = (f"d_{counter}" for counter in COUNTERS)
    return fold.with_deltas(valid_events(spark, data_dir)).selectExpr(
        "seq", "record_key", "event_type", *delta_columns
    )


def record_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event times in epoch milliseconds with a running max per key. Drops pre-1970 events and logs their count."""
    timestamped, before_epoch = sequencing.split_by_record_time(
        INVENTORY_EVENTS.load(spark, data_dir)
    )
    if dropped_count := before_epoch.count():
        logger.warning(
            "%d events have a negative record time and are left out", dropped_count
        )
    return timestamped


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-order events that moved their key's last-updated time backwards."""
    event_log = load_event_log(spark, data_dir)
    return sequencing.late_events(event_log.events, event_log.groups)


def correlation_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events of each order, ticket or transfer as numbered steps."""
    return sequencing.build_event_traces(valid_events(spark, data_dir))


def ingest_message_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all archived messages and return counts per day and outcome."""
    return intake.load_archive(
        spark,
        EVENT_MESSAGES.path(data_dir),
        make_scratch_path(spark, "events"),
        make_scratch_path(spark, "dead-letters"),
    )


def retained_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event log rows within the retention period, measured back from the latest ingest time."""
    raw_events = INVENTORY_EVENTS.load(spark, data_dir)
    (max_ingest_micros,) = raw_events.selectExpr(
        "coalesce(unix_micros(max(ingest_ts)), 0)"
    ).first()
    # A literal cutoff is pushed down to the scan, which then skips expired files.
    return raw_events.filter(
        f"ingest_ts >= timestamp_micros({max_ingest_micros - upkeep.CANONICAL_LOG.days * DAY})"
    )


def retention_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write copies of the five logs, delete expired data, and count the remaining rows per log and day."""
    return upkeep.enforce_retention(spark, make_scratch_path(spark, "logs"), data_dir)
