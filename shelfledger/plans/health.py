"""Monitoring and data quality queries for the event log and its source systems."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs import activity
from shelfledger.operators import dedup, monitoring, sketches
from shelfledger.plans.inputs import load_event_log
from shelfledger.session import make_scratch_path
from shelfledger.sources.tables import INVENTORY_EVENTS, LOCATIONS


def events_processed_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the applied events, units and keys for each of the nine event types."""
    return monitoring.count_events_by_type(load_event_log(spark, data_dir).events)


def dlq_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute reject counts and rates per day, source system and reason."""
    return monitoring.compute_reject_rates(INVENTORY_EVENTS.load(spark, data_dir))


def key_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events whose record key does not match their SKU and location."""
    return monitoring.key_mismatches(load_event_log(spark, data_dir).events)


def partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each log partition's load, its hottest key, and its rows whose key belongs to another partition."""
    return monitoring.partition_load(INVENTORY_EVENTS.load(spark, data_dir))


def repeated_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate event ids, distinguishing harmless redeliveries from ids reused for a different payload."""
    return dedup.find_duplicate_ids(load_event_log(spark, data_dir).events)


def source_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid events that violate conventions not enforced by validation, per source system and event type."""
    return monitoring.count_convention_violations(
        INVENTORY_EVENTS.load(spark, data_dir), LOCATIONS.load(spark, data_dir)
    )


def source_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over twelve hours in a source system's events for a location."""
    event_log = load_event_log(spark, data_dir)
    return monitoring.find_event_gaps(event_log.events, event_log.now)


def approx_distinct_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of event ids, keys and users per day, per week and overall."""
    return activity.sketch_activity(
        spark, INVENTORY_EVENTS.path(data_dir), make_scratch_path(spark, "sketches")
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of arrival lag, per source system and day."""
    return sketches.estimate_arrival_lag(INVENTORY_EVENTS.load(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the keys that account for at least 0.1% of events, with their estimated counts."""
    return sketches.find_hot_keys(load_event_log(spark, data_dir).events)
