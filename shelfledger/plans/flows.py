"""Queries on stock movements: transfers, the transfer network, reservations and write-offs."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs.levels import plan_replenishment
from shelfledger.operators import adjustments, network, reservations, returns, transfers
from shelfledger.plans.inputs import load_event_log
from shelfledger.session import make_scratch_path
from shelfledger.sources.tables import INVENTORY_EVENTS


def transfer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile dispatched and received quantities per transfer and SKU."""
    return transfers.reconcile_transfers(
        transfers.deduplicate_transfer_legs(load_event_log(spark, data_dir).events)
    )


def goods_in_transit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the units dispatched but not yet received, per SKU and day."""
    event_log = load_event_log(spark, data_dir)
    return transfers.compute_daily_in_transit(
        transfers.deduplicate_transfer_legs(event_log.events), event_log.now
    )


def transfer_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the groups of locations that share a SKU's stock through transfers."""
    event_log = load_event_log(spark, data_dir)
    return network.find_stock_pools(event_log.events, event_log.levels())


def supply_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transfer hops to each location from one that receives the SKU from suppliers."""
    return network.compute_hops_from_supply(load_event_log(spark, data_dir).events)


def recall_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the locations that each SKU's first delivery could have reached, with their subsequent sales."""
    return network.trace_recall_exposure(load_event_log(spark, data_dir).events)


def replenishment_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan transfers that replenish low stock from surplus elsewhere, and the remaining quantity to order."""
    return plan_replenishment(
        spark,
        INVENTORY_EVENTS.path(data_dir),
        make_scratch_path(spark, "replenishment"),
    )


def return_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each customer return to its purchase and flag returns that exceed the quantity sold."""
    return returns.match_returns_to_purchases(load_event_log(spark, data_dir).events)


def reservation_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shipped, released and outstanding quantities of each reservation."""
    return reservations.outcomes(load_event_log(spark, data_dir).events)


def adjustments_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the units written off and found in manual adjustments, per location and reason."""
    return adjustments.shrinkage_by_reason(load_event_log(spark, data_dir).events)
