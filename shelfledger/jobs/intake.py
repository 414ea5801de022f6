"""Jobs that ingest raw feeds and archived messages into canonical event tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import CANONICAL_EVENT_SCHEMA
from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.functions.times import on_utc_date, utc_date
from shelfledger.operators import codec, feeds
from shelfledger.operators.validation import IS_VALID, rejected, filter_valid_events
from shelfledger.session import run_concurrently
from shelfledger.sources.stores import (
    DailyPartitionedTable,
    SnapshotTable,
    split_on_disk,
)
from shelfledger.sources.tables import (
    ECOMMERCE_FEED,
    EVENT_MESSAGES,
    LOCATIONS,
    STORE_FEED,
    WAREHOUSE_FEED,
)


def normalise_feeds(
    spark: SparkSession,
    warehouse_path: str,
    store_path: str,
    ecommerce_path: str,
    locations_path: str,
    canonical_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Overwrite the canonical table with valid events from the three feeds and quarantine invalid events."""
    events = feeds.from_all_feeds(
        WAREHOUSE_FEED.read(spark, warehouse_path),
        STORE_FEED.read(spark, store_path),
        ECOMMERCE_FEED.read(spark, ecommerce_path),
        LOCATIONS.read(spark, locations_path),
    )
    with split_on_disk(
        feeds.first_deliveries(events).selectExpr(*CANONICAL_EVENT_SCHEMA), IS_VALID
    ) as (valid, invalid):
        canonical_events, _ = run_concurrently(
            spark,
            lambda: SnapshotTable(spark, canonical_path).replace(
                filter_valid_events(valid)
            ),
            lambda: SnapshotTable(spark, quarantine_path).replace(rejected(invalid)),
        )
    return canonical_events


def load_archive(
    spark: SparkSession,
    messages_path: str,
    events_path: str,
    dead_letters_path: str,
    day: date | None = None,
) -> DataFrame:
    """Load archived messages, optionally for a single UTC ``day``, into an event table and a dead-letter table.

    Each loaded day's partition is overwritten in both tables, even if one receives no rows for that day.
    Other partitions are unchanged. Returns daily outcome counts for the full contents of both tables.
    """
    messages = EVENT_MESSAGES.read(spark, messages_path)
    if day is not None:
        messages = messages.filter(on_utc_date("ingest_ts", day))
    events = DailyPartitionedTable(spark, events_path, "ingest_day")
    dead_letters = DailyPartitionedTable(spark, dead_letters_path, "ingest_day")

    def with_ingest_day(df: DataFrame) -> DataFrame:
        return with_columns(df, ingest_day=utc_date("ingest_ts"))

    days = (
        [day]
        if day
        else [
            row.ingest_day
            for row in with_ingest_day(messages)
            .select("ingest_day")
            .distinct()
            .collect()
        ]
    )
    with split_on_disk(codec.validate_messages(messages), "reject_reason IS NULL") as (
        valid,
        invalid,
    ):
        run_concurrently(
            spark,
            lambda: events.replace_days(
                with_ingest_day(codec.accepted(valid)), clear=days
            ),
            lambda: dead_letters.replace_days(
                with_ingest_day(codec.dead_letters(invalid)), clear=days
            ),
        )
    return _count_daily_outcomes(events.read(), dead_letters.read())


def _count_daily_outcomes(events: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Count stored messages by day and outcome (the event type if accepted, otherwise the reject reason)."""
    outcomes = events.selectExpr(
        "ingest_day",
        "event_type AS outcome",
        "true AS accepted",
        "seq",
        "quantity_delta",
    )
    outcomes = outcomes.unionByName(
        dead_letters.selectExpr(
            "ingest_day", "reject_reason AS outcome", "false AS accepted", "seq"
        ),
        allowMissingColumns=True,
    )
    return outcomes.groupBy("ingest_day", "outcome", "accepted").agg(
        *aliased_columns(
            messages="count(*)",
            first_seq="min(seq)",
            last_seq="max(seq)",
            net_quantity="sum(quantity_delta)",
        )
    )
