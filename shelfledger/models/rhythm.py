"""Cluster SKUs by day-of-week demand profile to help plan replenishment days."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.columns import with_columns, aliased_columns, sum_where
from shelfledger.functions.times import utc_date
from shelfledger.operators.sales import select_demand_events
from shelfledger.operators.validation import filter_valid_events
from shelfledger.session import checkpoint_dataframe, run_concurrently
from shelfledger.sources.stores import SnapshotTable
from shelfledger.sources.tables import INVENTORY_EVENTS

_WEEKDAYS = range(7)
# k-means converges to a local optimum, so fit with several seeds and keep the lowest-cost model.
_SEEDS = (1, 2, 3)


def cluster_demand(
    spark: SparkSession,
    events_path: str,
    centres_path: str,
    clusters: int = 4,
    min_units: int = 28,
) -> DataFrame:
    """Assign a ``cluster`` to each SKU with at least ``min_units`` of demand, and write the cluster centroids."""
    profiles = checkpoint_dataframe(
        build_weekday_profiles(
            filter_valid_events(INVENTORY_EVENTS.read(spark, events_path)), min_units
        )
    )
    clustered_df = _assign_clusters(profiles, clusters)
    centroid_expr = f"array({', '.join(f'avg(weekday_shares[{weekday}])' for weekday in _WEEKDAYS)})"
    centroids = clustered_df.groupBy("cluster").agg(
        *aliased_columns(
            skus="count(*)", units="sum(units)", weekday_shares=centroid_expr
        )
    )
    SnapshotTable(spark, centres_path).replace(centroids)
    return clustered_df


def build_weekday_profiles(events: DataFrame, min_units: int) -> DataFrame:
    """Compute each weekday's share of demand, Monday to Sunday, for SKUs with at least ``min_units`` of demand."""
    demand_events = with_columns(
        select_demand_events(events), weekday=f"weekday({utc_date('ingest_ts')})"
    )
    share_exprs = (
        f"try_divide({sum_where('units', f'weekday = {weekday}')}, sum(units))"
        for weekday in _WEEKDAYS
    )
    profiles = demand_events.groupBy("sku").agg(
        *aliased_columns(
            units="sum(units)", weekday_shares=f"array({', '.join(share_exprs)})"
        )
    )
    return profiles.filter(f"units >= {max(min_units, 1)}")


def _assign_clusters(profiles: DataFrame, max_clusters: int) -> DataFrame:
    # Spark's k-means fails unless it finds k distinct initial centroids; each initialization step adds candidates.
    k = min(max_clusters, profiles.select("weekday_shares").distinct().count())
    if k < 2:
        return with_columns(profiles, cluster="0")
    features_df = profiles.withColumn("features", array_to_vector("weekday_shares"))
    estimators = [
        KMeans(k=k, initSteps=k, seed=seed, tol=1e-3, predictionCol="cluster")
        for seed in _SEEDS
    ]
    models = run_concurrently(
        profiles.sparkSession,
        *(partial(estimator.fit, features_df) for estimator in estimators),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(features_df)
        .drop("features")
    )
