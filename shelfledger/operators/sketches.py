"""Approximate aggregations using mergeable sketches, for metrics that need a full shuffle to compute exactly."""

from datetime import date

from pyspark.sql import DataFrame

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.functions.times import micros_between, week_start, utc_date
from shelfledger.operators.validation import IS_VALID

# Maps each activity metric to the column whose distinct values it counts.
DISTINCT_COUNT_COLUMNS = {
    "event_ids": "event_id",
    "stock_keys": "record_key",
    "users": "user_id",
}
LAG_QUANTILES = {"p50_micros": 0.5, "p95_micros": 0.95, "p99_micros": 0.99}

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error below 0.1%.
_QUANTILE_SKETCH_SIZE = 4096
# Per-partition frequency sketches are merged into this many groups before the final merge.
_MERGE_GROUPS = 256


def build_daily_activity_sketches(events: DataFrame) -> DataFrame:
    """Aggregate events by ingest day into an event count and one HyperLogLog sketch per metric."""
    # Hash the values first: the sketch ignores empty strings, which must be counted here.
    sketch_exprs = {
        metric: f"hll_sketch_agg(IF({column} IS NULL, NULL, xxhash64({column})), {_REGISTER_BITS})"
        for metric, column in DISTINCT_COUNT_COLUMNS.items()
    }
    by_day = with_columns(events, ingest_day=utc_date("ingest_ts")).groupBy(
        "ingest_day"
    )
    return by_day.agg(*aliased_columns(events="count(*)", **sketch_exprs))


def estimate_activity_between(
    daily_sketches: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Merge the output of ``build_daily_activity_sketches`` into one row of estimates for an inclusive date range."""
    return daily_sketches.filter(
        daily_sketches.ingest_day.between(first_day, last_day)
    ).agg(*aliased_columns(**_activity_merge_exprs()))


def estimate_activity_by_period(daily_sketches: DataFrame) -> DataFrame:
    """Roll up the output of ``build_daily_activity_sketches`` into daily, weekly and overall estimates."""
    metrics = aliased_columns(**_activity_merge_exprs())
    periods_expr = f"stack(2, 'day', ingest_day, 'week', {week_start('ingest_day')}) AS (grain, period_start)"
    by_period = (
        daily_sketches.selectExpr("*", periods_expr)
        .groupBy("grain", "period_start")
        .agg(*metrics)
    )
    return by_period.unionByName(
        with_columns(daily_sketches.agg(*metrics), grain="'total'"),
        allowMissingColumns=True,
    )


def estimate_arrival_lag(raw_events: DataFrame) -> DataFrame:
    """Estimate quantiles of the lag from event time to ingest time for valid events, per source system and day."""
    valid_events = raw_events.filter(f"{IS_VALID} AND event_ts IS NOT NULL")
    lags = with_columns(
        valid_events,
        ingest_day=utc_date("ingest_ts"),
        lag=micros_between("event_ts", "ingest_ts"),
    )
    # Unlike percentile_approx, this sketch preserves full 64-bit precision.
    lag_sketches = lags.groupBy("source_system", "ingest_day").agg(
        *aliased_columns(
            events="count(*)",
            sketch=f"kll_sketch_agg_bigint(lag, {_QUANTILE_SKETCH_SIZE})",
            max_micros="max(lag)",
        )
    )
    quantile_exprs = {
        name: f"kll_sketch_get_quantile_bigint(sketch, {rank}D)"
        for name, rank in LAG_QUANTILES.items()
    }
    return lag_sketches.select(
        "source_system",
        "ingest_day",
        "events",
        *aliased_columns(**quantile_exprs),
        "max_micros",
    )


def find_hot_keys(events: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return every key with at least ``min_share`` of the events, and no key with less than half that share.

    The frequent-items sketch guarantees an error below 3.5 times the number of events, divided by
    the number of counters. Here that is under a quarter of ``min_share``, so a threshold at three
    quarters of it separates the two cases regardless of input order.
    """
    num_counters = int(16 / min_share)
    num_candidates = int(2 / min_share)
    with_merge_group = with_columns(
        events, merge_group=f"spark_partition_id() % {_MERGE_GROUPS}"
    )
    partial_sketches = with_merge_group.groupBy("merge_group").agg(
        *aliased_columns(
            events="count(*)",
            sketch=f"approx_top_k_accumulate(record_key, {num_counters})",
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would fail on zero sketches.
    merged_sketch = partial_sketches.groupBy(*aliased_columns(everything="true")).agg(
        *aliased_columns(
            total_events="sum(events)",
            sketch=f"approx_top_k_combine(sketch, {num_counters})",
        )
    )
    top_keys = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {num_candidates})) AS (record_key, estimated_events)",
        "total_events",
    )
    return top_keys.filter(f"estimated_events >= {0.75 * min_share}D * total_events")


def _activity_merge_exprs() -> dict[str, str]:
    estimate_exprs = {
        metric: f"hll_sketch_estimate(hll_union_agg({metric}))"
        for metric in DISTINCT_COUNT_COLUMNS
    }
    return {"events": "coalesce(sum(events), 0)", **estimate_exprs}
