"""Input loading shared by most queries."""

from pyspark.sql import SparkSession

from shelfledger.operators.event_log import EventLog
from shelfledger.sources.tables import INVENTORY_EVENTS


def load_event_log(spark: SparkSession, data_dir: str) -> EventLog:
    """Load the event log from ``data_dir``."""
    return EventLog(INVENTORY_EVENTS.load(spark, data_dir))
