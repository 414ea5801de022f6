"""Tests that sketch estimates stay within their stated error bounds."""

from collections import Counter
from datetime import date, timedelta

import pytest

from shelfledger.jobs import activity
from shelfledger.operators import sketches
from shelfledger.plans import health
from shelfledger.sources.tables import INVENTORY_EVENTS
from tests.support import make_event, make_df, rows, run_reference_sql


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


def assert_close_to_exact(estimates, events):
    assert estimates.events == len(events)
    for metric, column in sketches.DISTINCT_COUNT_COLUMNS.items():
        assert estimates[metric] == pytest.approx(
            events[column].nunique(), rel=0.05, abs=2
        )


def test_estimates_distinct_counts_by_period_and_date_range(spark, tmp_path, data_dir):
    events = run_reference_sql("valid_events", data_dir).df()
    days = events.ingest_ts.dt.date
    periods = activity.sketch_activity(
        spark, INVENTORY_EVENTS.path(data_dir), tmp_path
    ).collect()

    weeks = {day - timedelta(days=day.weekday()) for day in days.unique()}
    assert Counter(period.grain for period in periods) == {
        "day": days.nunique(),
        "week": len(weeks),
        "total": 1,
    }
    for period in periods:
        start = period.period_start or days.min()
        end = {"day": start, "week": start + timedelta(days=6), "total": days.max()}[
            period.grain
        ]
        assert_close_to_exact(period, events[days.between(start, end)])
    date_range = date(2025, 3, 8), date(2025, 3, 19)
    assert_close_to_exact(
        activity.estimate_activity(spark, tmp_path, *date_range).first(),
        events[days.between(*date_range)],
    )


def test_distinct_count_includes_empty_strings_and_excludes_nulls(spark):
    def estimate_users(*user_ids):
        daily_df = sketches.build_daily_activity_sketches(
            make_df(
                spark,
                [make_event(seq, user_id=user) for seq, user in enumerate(user_ids)],
            )
        )
        return (
            sketches.estimate_activity_by_period(daily_df)
            .filter("grain = 'total'")
            .first()
            .users
        )

    assert (
        estimate_users(),
        estimate_users(None),
        estimate_users("", " ", "", None),
    ) == (0, 0, 2)


def test_lag_quantiles_are_observed_values_within_rank_error(spark, data_dir):
    events = run_reference_sql("canonical_events", data_dir).filter(
        "reject_reason IS NULL AND event_ts IS NOT NULL"
    )
    exact_lags = events.aggregate(
        "source_system, ingest_ts::DATE, list(epoch_us(ingest_ts) - epoch_us(event_ts))"
    )
    lags_by_group = {
        (source_system, day): lags for source_system, day, lags in exact_lags.fetchall()
    }

    for group in health.approx_arrival_lag(spark, data_dir).collect():
        lags = lags_by_group.pop((group.source_system, group.ingest_day))
        assert (group.events, group.max_micros) == (len(lags), max(lags))
        for name, rank in sketches.LAG_QUANTILES.items():
            assert group[name] in lags
            assert sum(lag < group[name] for lag in lags) <= (rank + 0.005) * len(lags)
            assert sum(lag <= group[name] for lag in lags) >= (rank - 0.005) * len(lags)
    assert not lags_by_group


def test_finds_hot_keys_when_cardinality_exceeds_sketch_capacity(spark):
    key_expr = """
        CASE WHEN id % 3 = 0 THEN 'a third' WHEN id % 999 = 1 THEN 'just enough'
             WHEN id % 2100 = 2 THEN 'too few' ELSE string(id) END"""
    events_df = spark.range(0, 600_000, numPartitions=7).selectExpr(
        f"{key_expr} AS record_key"
    )

    assert rows(sketches.find_hot_keys(events_df)) == [
        ("a third", pytest.approx(200_000, abs=300), 600_000),
        ("just enough", pytest.approx(601, abs=300), 600_000),
    ]
    assert sketches.find_hot_keys(events_df.filter("record_key = 'none'")).isEmpty()


def test_hot_key_counts_are_exact_for_small_log(spark, awkward_dir):
    exact_counts = (
        run_reference_sql("stock_levels", awkward_dir)
        .select("record_key, version, (sum(version) OVER ())::BIGINT")
        .fetchall()
    )
    hot_keys = set(rows(health.approx_hot_keys(spark, awkward_dir)))

    assert (
        {row for row in exact_counts if row[1] >= 0.001 * row[2]}
        <= hot_keys
        <= set(exact_counts)
    )
