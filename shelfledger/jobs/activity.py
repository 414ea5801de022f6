"""Jobs that write and query daily distinct-count sketches."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfledger.operators import sketches
from shelfledger.operators.validation import filter_valid_events
from shelfledger.sources.stores import SnapshotTable
from shelfledger.sources.tables import INVENTORY_EVENTS


def sketch_activity(
    spark: SparkSession, events_path: str, sketches_path: str
) -> DataFrame:
    """Write one row of sketches per day of the log and estimate daily, weekly and overall distinct counts."""
    events = filter_valid_events(INVENTORY_EVENTS.read(spark, events_path))
    return sketches.estimate_activity_by_period(
        SnapshotTable(spark, sketches_path).replace(
            sketches.build_daily_activity_sketches(events)
        )
    )


def estimate_activity(
    spark: SparkSession, sketches_path: str, first_day: date, last_day: date
) -> DataFrame:
    """Estimate the number of distinct event ids, keys and users in a date range using only the stored sketches."""
    return sketches.estimate_activity_between(
        SnapshotTable(spark, sketches_path).read(), first_day, last_day
    )
