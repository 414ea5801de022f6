"""Jobs that compute stock levels from the full event log."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import REJECTED_EVENT_SCHEMA
from shelfledger.operators import efficiency, history, replenishment
from shelfledger.operators.codec import encode_levels
from shelfledger.operators.event_log import EventLog
from shelfledger.session import run_concurrently
from shelfledger.sources.stores import DailyPartitionedTable, SnapshotTable
from shelfledger.sources.tables import INVENTORY_EVENTS


def rebuild_levels(
    spark: SparkSession, events_path: str, levels_path: str, rejects_path: str
) -> DataFrame:
    """Rebuild the stock level table from the full event log and write the rejected events."""
    log = EventLog(INVENTORY_EVENTS.read(spark, events_path))
    levels, _ = run_concurrently(
        spark,
        lambda: SnapshotTable(spark, levels_path).replace(log.levels()),
        lambda: store_rejects(spark, events_path, rejects_path),
    )
    return levels


def store_rejects(
    spark: SparkSession, events_path: str, rejects_path: str
) -> DataFrame:
    """Overwrite the dead-letter table with the log's invalid events and their reject reasons."""
    rejects = EventLog(INVENTORY_EVENTS.read(spark, events_path)).rejects
    return SnapshotTable(spark, rejects_path).replace(
        rejects.selectExpr(*REJECTED_EVENT_SCHEMA)
    )


def publish_levels(
    spark: SparkSession, events_path: str, messages_path: str
) -> DataFrame:
    """Publish each key's current stock level as a keyed JSON message for subscribers."""
    levels = EventLog(INVENTORY_EVENTS.read(spark, events_path)).levels()
    return SnapshotTable(spark, messages_path).replace(encode_levels(levels))


def plan_replenishment(
    spark: SparkSession, events_path: str, plan_path: str, cover_days: int = 7
) -> DataFrame:
    """Overwrite the plan with transfers and supplier orders that give each location ``cover_days`` of stock."""
    log = EventLog(INVENTORY_EVENTS.read(spark, events_path))
    outflows = efficiency.compute_recent_outflows(log.events, log.now)
    return SnapshotTable(spark, plan_path).replace(
        replenishment.plan(log.levels(), outflows, cover_days)
    )


def store_daily_closing(
    spark: SparkSession, events_path: str, closing_path: str
) -> DataFrame:
    """Write each key's daily closing stock to a table partitioned by day."""
    log = EventLog(INVENTORY_EVENTS.read(spark, events_path))
    table = DailyPartitionedTable(spark, closing_path, "stock_day")
    table.replace_days(history.daily_closing(log.ledger(), log.now))
    return table.read()
