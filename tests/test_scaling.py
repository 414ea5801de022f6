"""Tests that hot keys are distributed across tasks and that query plans avoid unnecessary reads and shuffles."""

import re
from bisect import bisect_right

import pytest
from pyspark.sql import functions as F

from shelfledger.functions.columns import with_bucket_index
from shelfledger.operators import running
from shelfledger.operators.running import OrderedGroups
from shelfledger.operators.skew import HotGroups, skew_aware_left_join
from shelfledger.plans import events, stock, timeline
from tests.support import rows


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("cut_count", [0, 1, 6, 20_000])
def test_bucket_index_works_as_join_key_for_any_boundary_count(spark, cut_count):
    boundaries = [i - i % 3 for i in range(cut_count)]
    values_df = spark.range(-2, cut_count + 2)
    bucketed_df = with_bucket_index(values_df, "rank", "id", boundaries).join(
        values_df.selectExpr("id AS rank"), "rank"
    )

    assert rows(bucketed_df, "id", "rank") == [
        (value, bisect_right(boundaries, value)) for value in range(-2, cut_count + 2)
    ]


def test_hot_key_slices_stay_under_twice_target_size(spark):
    key_expr = "CASE WHEN id % 3 = 0 THEN 'steady' WHEN id < 30000 THEN 'burst' ELSE string(id % 1000) END"
    log_df = spark.range(300_000).selectExpr(
        f"{key_expr} AS record_key", "id * id AS seq"
    )
    groups = OrderedGroups(log_df, slice_rows=2_000)

    slice_sizes_df = groups.sliced(log_df).groupBy(*groups.partition).count()
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 4_000
    assert rows(
        slice_sizes_df.groupBy("record_key").count().filter("count > 1"), "record_key"
    ) == [("burst",), ("steady",)]


def test_sliced_running_values_match_unsliced_windows(spark):
    log_df = spark.range(400).selectExpr(
        "string(least(id % 5, 2)) AS record_key",
        "id AS seq",
        "hash(id) % 9L AS change",
        "IF(id % 37 = 5, id, NULL) AS rare",
    )
    measures = {
        "total": running.total("change"),
        "group_total": running.group_total("change"),
        "highest": running.running_max("rare"),
        "opener": running.first("change"),
        "earlier": running.previous_non_null("rare"),
        "later": running.next_value("change"),
        "level": running.level_before("change"),
    }
    sliced_groups = OrderedGroups(log_df, slice_rows=6)
    unsliced_groups = OrderedGroups(log_df)

    assert sliced_groups.is_sliced and not unsliced_groups.is_sliced
    reverse_sliced_df = OrderedGroups(log_df, order=["-seq"], slice_rows=6).sliced(
        log_df
    )
    expected = rows(unsliced_groups.running(log_df, **measures))
    assert rows(sliced_groups.running(log_df, **measures)) == expected
    assert (
        rows(
            sliced_groups.running(reverse_sliced_df, **measures),
            *log_df.columns,
            *measures,
        )
        == expected
    )


def test_salting_splits_only_hot_key_and_preserves_all_rows(spark, tiny_slices):
    key_expr = "CASE WHEN id < 200 THEN 'busy' WHEN id < 290 THEN string(id) END"
    requests_df = spark.range(300).selectExpr("id", f"{key_expr} AS key")
    lookup_df = spark.createDataFrame([("busy", 1), ("250", 2)], "key string, fact int")

    hot_groups = HotGroups.of(requests_df, ["key"])
    salted_df = hot_groups.deal_out(requests_df, "id", "salt")
    replicated_df = hot_groups.repeat(lookup_df, "salt")
    assert salted_df.groupBy("key", "salt").count().agg(F.max("count")).first()[0] < 25
    assert replicated_df.filter("key = '250'").count() == 1
    assert rows(skew_aware_left_join(requests_df, lookup_df, ["key"], "id")) == rows(
        requests_df.join(lookup_df, "key", "left")
    )


def test_current_levels_shuffles_once_and_prunes_columns(spark, data_root, plan_of):
    plan = plan_of(stock.current_levels(spark, f"{data_root}/sf0.001"))

    assert count_shuffles(plan) == 1
    assert (
        "HashAggregate" in plan and "SortAggregate" not in plan and "Python" not in plan
    )
    assert "IsNotNull(record_key)" in re.search(r"PushedFilters.*", plan)[0]
    assert not re.search(
        r"reason|user_id|correlation_id", re.search(r"ReadSchema.*", plan)[0]
    )


def test_weekly_roll_forward_shuffles_once(spark, data_root, plan_of):
    assert (
        count_shuffles(
            plan_of(timeline.weekly_roll_forward(spark, f"{data_root}/sf0.001"))
        )
        == 1
    )


def test_chained_sliced_windows_shuffle_event_log_once(
    spark, tiny_slices, data_root, plan_of
):
    plan = plan_of(timeline.stock_level_intervals(spark, f"{data_root}/sf0.001"))

    shuffled_columns = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert sum("seq#" in columns for columns in shuffled_columns) == 1


def test_filter_on_decoded_columns_does_not_reparse_json(spark, data_root, plan_of):
    plan = plan_of(
        events.decoded_events(spark, f"{data_root}/sf0.001").filter(
            "sku = 'A' AND quantity_delta > 0"
        )
    )

    assert plan.count("from_json") == 1
    assert count_shuffles(plan) == 0


def test_retention_filter_is_pushed_down_to_scan(spark, data_root, plan_of):
    assert "GreaterThanOrEqual(ingest_ts" in plan_of(
        events.retained_events(spark, f"{data_root}/sf0.001")
    )
