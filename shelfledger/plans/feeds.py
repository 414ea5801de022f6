"""Queries that normalise the raw feeds into canonical events."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import CANONICAL_EVENT_SCHEMA
from shelfledger.jobs import intake
from shelfledger.operators import feeds
from shelfledger.session import make_scratch_path
from shelfledger.sources.tables import (
    ECOMMERCE_FEED,
    FEEDS,
    LOCATIONS,
    STORE_FEED,
    WAREHOUSE_FEED,
)


def warehouse_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unvalidated event per warehouse movement."""
    events = feeds.from_warehouse(
        WAREHOUSE_FEED.load(spark, data_dir), LOCATIONS.load(spark, data_dir)
    )
    return events.selectExpr(*feeds.FEED_EVENT).distinct()


def store_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unvalidated event per line item of each point-of-sale ticket."""
    events = feeds.from_stores(
        STORE_FEED.load(spark, data_dir).distinct(), LOCATIONS.load(spark, data_dir)
    )
    return events.selectExpr(*feeds.FEED_EVENT)


def ecommerce_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one unvalidated event per e-commerce notification, with retries deduplicated."""
    events = feeds.from_web_shop(ECOMMERCE_FEED.load(spark, data_dir))
    return feeds.first_deliveries(events).selectExpr("delivery_id", *feeds.FEED_EVENT)


def source_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all three feeds into keyed, unvalidated events, with redeliveries deduplicated."""
    events = feeds.from_all_feeds(
        *(table.load(spark, data_dir) for table in (*FEEDS, LOCATIONS))
    )
    return feeds.first_deliveries(events).selectExpr(*CANONICAL_EVENT_SCHEMA)


def feeds_to_canonical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the table of valid, keyed events from all three feeds."""
    input_paths = (table.path(data_dir) for table in (*FEEDS, LOCATIONS))
    return intake.normalise_feeds(
        spark,
        *input_paths,
        make_scratch_path(spark, "canonical"),
        make_scratch_path(spark, "quarantine")
    )
