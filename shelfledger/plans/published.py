"""Queries on the log of published stock levels."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import LEVEL_SCHEMA
from shelfledger.jobs import upkeep
from shelfledger.operators import level_log
from shelfledger.operators.codec import decode_levels
from shelfledger.session import make_scratch_path
from shelfledger.sources.tables import STOCK_LEVEL_LOG, STOCK_SNAPSHOT


def decoded_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each published message into typed columns, marking it as a level, a tombstone or malformed."""
    return decode_levels(STOCK_LEVEL_LOG.load(spark, data_dir)).selectExpr(
        "seq", *LEVEL_SCHEMA, "status", "published_ts"
    )


def compacted_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the compacted log: the latest message per key, excluding deleted keys."""
    return upkeep.compact_level_log(
        spark, STOCK_LEVEL_LOG.path(data_dir), make_scratch_path(spark, "compacted")
    )


def version_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the published levels that have a higher version into a copy of the snapshot."""
    return upkeep.merge_published_levels(
        spark,
        STOCK_LEVEL_LOG.path(data_dir),
        make_scratch_path(spark, "levels"),
        STOCK_SNAPSHOT.path(data_dir),
    )


def snapshot_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the snapshot matches the published level for each key."""
    return level_log.detect_level_drift(
        STOCK_SNAPSHOT.load(spark, data_dir), STOCK_LEVEL_LOG.load(spark, data_dir)
    )


def level_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the published log for duplicate, conflicting, out-of-order and skipped versions per key."""
    return level_log.audit_versions(STOCK_LEVEL_LOG.load(spark, data_dir))
