"""Queries on current stock."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs import incremental, levels
from shelfledger.operators import availability, efficiency, fold, replays
from shelfledger.operators.running import OrderedGroups
from shelfledger.plans.inputs import load_event_log
from shelfledger.session import make_scratch_path
from shelfledger.sources.replay import compute_range_boundaries
from shelfledger.sources.tables import (
    INVENTORY_EVENTS,
    LOCATIONS,
    STOCK_LOOKUPS,
    STOCK_SNAPSHOT,
)


def current_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each key's stock level from the full event log, without writing any output."""
    return load_event_log(spark, data_dir).levels()


def stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the stock level table from the full log in a single run that also writes the rejected events."""
    return levels.rebuild_levels(
        spark,
        INVENTORY_EVENTS.path(data_dir),
        make_scratch_path(spark, "levels"),
        make_scratch_path(spark, "rejects"),
    )


def stock_levels_chunked(
    spark: SparkSession, data_dir: str, slice_rows: int = 2_000
) -> DataFrame:
    """Compute the same stock levels, splitting hot keys into much smaller slices than the session default."""
    event_log = load_event_log(spark, data_dir)
    return fold.stock_levels(
        event_log.events,
        OrderedGroups(event_log.logged, slice_rows=slice_rows),
        event_log.sums,
    )


def resume_from_state(
    spark: SparkSession, data_dir: str, num_runs: int = 3
) -> DataFrame:
    """Build the stock level table by applying the log to the snapshot in ``num_runs`` incremental runs."""
    paths = {
        "events_path": INVENTORY_EVENTS.path(data_dir),
        "snapshot_path": STOCK_SNAPSHOT.path(data_dir),
        "levels_path": make_scratch_path(spark, "levels"),
        "rejects_path": make_scratch_path(spark, "rejects"),
    }
    for through_seq in compute_range_boundaries(
        INVENTORY_EVENTS.load(spark, data_dir), "seq", num_runs
    ):
        incremental.apply_new_events(spark, **paths, through_seq=through_seq)
    return incremental.apply_new_events(spark, **paths)


def encoded_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock level in its published format: the key and a JSON value with nine properties."""
    return levels.publish_levels(
        spark, INVENTORY_EVENTS.path(data_dir), make_scratch_path(spark, "published")
    )


def available_to_sell(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units available to sell for each key."""
    return current_levels(spark, data_dir).select(
        "record_key", "sku", "location_id", "available_to_sell"
    )


def total_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total units on hand or in transit for each key."""
    return current_levels(spark, data_dir).select(
        "record_key", "sku", "location_id", "total_quantity"
    )


def rekeyed_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock levels by the key derived from each event's SKU and location, ignoring its original key."""
    return replays.replay_by_derived_key(INVENTORY_EVENTS.load(spark, data_dir))


def idempotent_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stock levels after deduplicating by event id, and the drift that duplicates cause in the default levels."""
    return replays.replay_deduplicated(load_event_log(spark, data_dir))


def event_time_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the counters in event-time order, and their drift from the default ordering."""
    return replays.replay_in_event_time_order(load_event_log(spark, data_dir))


def stock_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each stock request against the current levels."""
    return availability.check_requested_availability(
        STOCK_LOOKUPS.load(spark, data_dir), current_levels(spark, data_dir)
    )


def channel_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units available to sell per SKU in the warehouse, store and e-commerce channels."""
    return availability.aggregate_by_channel(
        current_levels(spark, data_dir), LOCATIONS.load(spark, data_dir)
    )


def stock_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stock totals by location, region and channel, with a grand total."""
    return availability.rollup_by_location(
        current_levels(spark, data_dir), LOCATIONS.load(spark, data_dir)
    )


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many days each key's stock will last at the outflow rate of the last four weeks."""
    event_log = load_event_log(spark, data_dir)
    return efficiency.days_of_cover(event_log.levels(), event_log.events, event_log.now)
