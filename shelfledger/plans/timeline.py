"""Queries on stock over time."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs import corrections, levels
from shelfledger.operators import as_of, efficiency, history
from shelfledger.plans.inputs import load_event_log
from shelfledger.session import make_scratch_path
from shelfledger.sources.tables import INVENTORY_EVENTS, STOCK_COUNTS, STOCK_LOOKUPS


def stock_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's stock level after each of its events."""
    return history.changelog(load_event_log(spark, data_dir).ledger())


def stock_changelog_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample the changelog to at most one level per key per ten-minute window."""
    return history.thinned_changelog(load_event_log(spark, data_dir).ledger())


def clamped_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events whose requested quantity exceeded their key's stock, with the shortfall in units."""
    return history.shortfalls(load_event_log(spark, data_dir).ledger())


def weekly_roll_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a weekly roll-forward from opening to closing stock for each key."""
    return history.weekly_statement(load_event_log(spark, data_dir).ledger())


def daily_fold_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each key and day as two values per counter that map any opening level to its closing level."""
    event_log = load_event_log(spark, data_dir)
    return history.daily_summaries(event_log.events, event_log.groups)


def daily_closing_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return daily closing stock per key, including days without events."""
    return levels.store_daily_closing(
        spark, INVENTORY_EVENTS.path(data_dir), make_scratch_path(spark, "closing")
    )


def stock_level_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per validity interval during which a key's counters were unchanged."""
    event_log = load_event_log(spark, data_dir)
    return history.validity_intervals(event_log.sliced_ledger(), event_log.groups)


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's stockout periods with their duration and unmet demand."""
    event_log = load_event_log(spark, data_dir)
    return history.stockouts(event_log.sliced_ledger(), event_log.groups, event_log.now)


def stock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each key's time-weighted average stock, in-stock rate and turnover."""
    event_log = load_event_log(spark, data_dir)
    return efficiency.compute_turnover(event_log.ledger(), event_log.now)


def stock_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the FIFO layers that make up the stock on hand."""
    event_log = load_event_log(spark, data_dir)
    return efficiency.compute_fifo_layers(
        event_log.sliced_ledger(), event_log.groups, event_log.now
    )


def stock_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stock level as of each lookup's request time."""
    return as_of.answer_as_of(
        STOCK_LOOKUPS.load(spark, data_dir), load_event_log(spark, data_dir)
    )


def cycle_count_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each physical count with the book stock at count time and return the required adjustment."""
    return corrections.book_counts(
        spark,
        STOCK_COUNTS.path(data_dir),
        INVENTORY_EVENTS.path(data_dir),
        make_scratch_path(spark, "adjustments"),
        make_scratch_path(spark, "quarantine"),
    )
