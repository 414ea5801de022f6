"""Maintenance jobs for stored logs and tables: compaction, retention and upserting published stock levels."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.functions.times import DAY, EPOCH, utc_date
from shelfledger.operators import level_log
from shelfledger.operators.codec import decode_levels
from shelfledger.operators.validation import rejected
from shelfledger.session import run_concurrently
from shelfledger.sources import tables
from shelfledger.sources.stores import DailyPartitionedTable, SnapshotTable

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class LogRetentionPolicy:
    """A log's data source and its retention period in ``days``, based on ``time_column``."""

    name: str
    days: int
    time_column: str
    table: tables.Table
    part: Callable[[DataFrame], DataFrame] = lambda df: df


# Retention period for each log.
CANONICAL_LOG = LogRetentionPolicy(
    "canonical", 30, "ingest_ts", tables.INVENTORY_EVENTS
)
RETENTION_POLICIES = (
    CANONICAL_LOG,
    LogRetentionPolicy(
        "dead_letters", 7, "ingest_ts", tables.INVENTORY_EVENTS, rejected
    ),
    LogRetentionPolicy("warehouse", 7, "received_ts", tables.WAREHOUSE_FEED),
    LogRetentionPolicy("store", 7, "received_ts", tables.STORE_FEED),
    LogRetentionPolicy("ecommerce", 7, "received_ts", tables.ECOMMERCE_FEED),
)


def compact_level_log(
    spark: SparkSession, level_log_path: str, compacted_path: str
) -> DataFrame:
    """Overwrite the compacted log with the latest published message per key, excluding deleted keys."""
    messages = tables.STOCK_LEVEL_LOG.read(spark, level_log_path)
    return SnapshotTable(spark, compacted_path).replace(level_log.compact(messages))


def merge_published_levels(
    spark: SparkSession, level_log_path: str, levels_path: str, snapshot_path: str
) -> DataFrame:
    """Upsert published levels into a stock level table, replacing a row only if the incoming version is higher.

    A new table is initialized from ``snapshot_path``. The ``action`` column records how this merge affected each row.
    """
    table = SnapshotTable(spark, levels_path)
    existing = (
        table.read()
        if table.exists()
        else table.replace(tables.STOCK_SNAPSHOT.read(spark, snapshot_path))
    )
    published = decode_levels(tables.STOCK_LEVEL_LOG.read(spark, level_log_path))
    return table.replace(level_log.upsert_by_version(existing, published))


def enforce_retention(
    spark: SparkSession, logs_path: str, data_dir: str | None = None
) -> DataFrame:
    """Remove expired rows from the stored logs and return the retained row counts per log and day.

    If ``data_dir`` is given, its canonical log, dead letters and raw feeds are first copied in, partitioned by day.
    Cutoffs are relative to the latest canonical ingest timestamp. Fully expired partitions are dropped without a
    scan, and only the partition containing the cutoff is rewritten. Expired files from this run are deleted; those
    from earlier runs stay on disk unreferenced, and ``list_expired_folders`` lists them for their owner to delete.
    """
    log_tables = _get_log_tables(spark, logs_path)

    def copy_log(policy: LogRetentionPolicy) -> None:
        df = policy.part(policy.table.load(spark, data_dir))
        log_tables[policy.name].replace_days(
            with_columns(df, log_day=utc_date(policy.time_column))
        )

    def expire_and_count(
        policy: LogRetentionPolicy, now_micros: int | None
    ) -> DataFrame:
        if now_micros is not None:
            _apply_retention(
                log_tables[policy.name],
                policy.time_column,
                now_micros - policy.days * DAY,
            )
        by_day = with_columns(
            log_tables[policy.name].read(), log_name=repr(policy.name)
        ).groupBy("log_name", "log_day")
        return by_day.agg(
            *aliased_columns(
                kept_rows="count(*)", oldest_ts=f"min({policy.time_column})"
            )
        )

    if data_dir is not None:
        run_concurrently(
            spark, *(partial(copy_log, policy) for policy in RETENTION_POLICIES)
        )
    canonical = log_tables[CANONICAL_LOG.name]
    (latest_micros,) = (
        canonical.read(canonical.days()[-1:])
        .selectExpr("unix_micros(max(ingest_ts))")
        .first()
    )
    return reduce(
        DataFrame.unionByName,
        run_concurrently(
            spark,
            *(
                partial(expire_and_count, policy, latest_micros)
                for policy in RETENTION_POLICIES
            ),
        ),
    )


def list_expired_folders(spark: SparkSession, logs_path: str) -> DataFrame:
    """Return the ``log_name`` and ``folder`` of each folder that is still on disk but no longer referenced."""
    folders = [
        (name, path)
        for name, table in _get_log_tables(spark, logs_path).items()
        for path in table.superseded()
    ]
    return spark.createDataFrame(folders, "log_name string, folder string")


def _get_log_tables(
    spark: SparkSession, logs_path: str
) -> dict[str, DailyPartitionedTable]:
    return {
        policy.name: DailyPartitionedTable(
            spark, f"{logs_path}/{policy.name}", "log_day"
        )
        for policy in RETENTION_POLICIES
    }


def _apply_retention(
    table: DailyPartitionedTable, time_column: str, cutoff_micros: int
) -> None:
    cutoff_day = EPOCH + timedelta(days=cutoff_micros // DAY)
    retained_rows = table.read([cutoff_day]).filter(
        f"{time_column} >= timestamp_micros({cutoff_micros})"
    )
    table.replace_days(
        retained_rows, clear=[day for day in table.days() if day <= cutoff_day]
    )
    if unused_paths := table.vacuum():
        logger.info(
            "%d folders of earlier runs are no longer in use: %s",
            len(unused_paths),
            ", ".join(unused_paths),
        )
