"""Queries that train a model on the event log and return its predictions."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.models import anomalies, forecast, release, rhythm, stockout
from shelfledger.session import make_scratch_path
from shelfledger.sources.tables import INVENTORY_EVENTS


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast daily demand per SKU for the log's last week, alongside actual and prior-week demand."""
    return forecast.forecast_demand(
        spark, INVENTORY_EVENTS.path(data_dir), make_scratch_path(spark, "model")
    )


def stockout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict stockout risk for each key in stock at the start of the log's last week, alongside the actual outcome."""
    return stockout.predict_stockouts(
        spark, INVENTORY_EVENTS.path(data_dir), make_scratch_path(spark, "model")
    )


def reservation_release_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict release risk for each reservation in the log's last week, alongside the actual outcome."""
    return release.predict_releases(
        spark, INVENTORY_EVENTS.path(data_dir), make_scratch_path(spark, "model")
    )


def demand_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group SKUs into four clusters by their day-of-week demand profile."""
    return rhythm.cluster_demand(
        spark, INVENTORY_EVENTS.path(data_dir), make_scratch_path(spark, "centres")
    )


def unusual_adjustments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manual adjustments that are outliers within their peer group, ranked for review."""
    return anomalies.rank_unusual_adjustments(
        spark, INVENTORY_EVENTS.path(data_dir), make_scratch_path(spark, "model")
    )
