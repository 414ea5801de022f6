"""Tests for model quality on holdout data and for data leakage from the holdout week."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from shelfledger.models import anomalies, forecast, release, rhythm, stockout
from shelfledger.models.holdout import get_holdout_start
from shelfledger.models.registry import get_latest_model
from shelfledger.sources.stores import SnapshotTable
from shelfledger.sources.tables import INVENTORY_EVENTS
from tests.support import timestamp_at, make_event, rows, run_reference_sql, write


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def events_path(data_dir):
    return INVENTORY_EVENTS.path(data_dir)


@pytest.fixture(scope="module")
def cutoff(spark, awkward_dir):
    return get_holdout_start(INVENTORY_EVENTS.load(spark, awkward_dir))


@pytest.fixture
def with_other_last_week(tmp_path, awkward_dir, cutoff):
    def rewrite_holdout(get_overrides):
        events = pq.read_table(INVENTORY_EVENTS.path(awkward_dir)).to_pylist()
        modified_events = [
            row | get_overrides(row) if row["ingest_ts"].date() >= cutoff else row
            for row in events
        ]
        return write(tmp_path / "other", modified_events)

    return rewrite_holdout


def area_under_roc(scored_rows):
    scores, labels = (pd.Series(column) for column in zip(*scored_rows, strict=True))
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_forecast_beats_seasonal_naive_baseline(spark, tmp_path, events_path):
    forecast_pdf = forecast.forecast_demand(spark, events_path, tmp_path).toPandas()
    error, naive_error = (
        (forecast_pdf[name] - forecast_pdf.actual_units).abs().sum()
        for name in ("forecast_units", "naive_units")
    )

    assert error <= 0.95 * naive_error
    assert forecast_pdf.forecast_units.between(0, np.inf, inclusive="left").all()
    model = get_latest_model(spark, tmp_path)
    assert (model.report["forecast_error"], model.report["naive_error"]) == (
        pytest.approx(error),
        naive_error,
    )
    assert spark.read.parquet(model.path).count() * 7 == len(forecast_pdf)


def test_forecast_covers_known_skus_without_holdout_leakage(
    spark, tmp_path, awkward_dir, cutoff, with_other_last_week
):
    sales = run_reference_sql("valid_events", awkward_dir).filter(
        "event_type IN ('SALE', 'FULFILLMENT')"
    )
    daily_sales = sales.aggregate(
        f"sku, ingest_ts::DATE - DATE '{cutoff}', sum(abs(quantity_delta))"
    ).fetchall()
    units_by_sku_day = {(sku, day): total for sku, day, total in daily_sales}
    known_skus = sorted({sku for sku, day in units_by_sku_day if day < 0})
    result_df = forecast.forecast_demand(
        spark, INVENTORY_EVENTS.path(awkward_dir), tmp_path
    )
    perturbed_df = forecast.forecast_demand(
        spark, with_other_last_week(lambda row: {"quantity_delta": 500}), tmp_path
    )

    assert rows(
        result_df,
        "sku",
        f"date_diff(demand_day, '{cutoff}')",
        "actual_units",
        "naive_units",
    ) == [
        (
            sku,
            day,
            units_by_sku_day.get((sku, day), 0),
            units_by_sku_day.get((sku, day - 7), 0),
        )
        for sku in known_skus
        for day in range(7)
    ]
    assert rows(result_df, "sku", "demand_day", "forecast_units") == rows(
        perturbed_df, "sku", "demand_day", "forecast_units"
    )


def test_forecast_is_robust_to_barcode_entered_as_quantity(spark, tmp_path):
    sales = [
        make_event(hour, "SALE", -1, ingest_ts=timestamp_at(hours=hour))
        for hour in range(28 * 24)
    ]
    sales[20 * 24]["quantity_delta"] = -4_006_381_333_931

    forecast_df = forecast.forecast_demand(
        spark, write(tmp_path / "log", sales), tmp_path / "model"
    )
    assert rows(forecast_df, "forecast_units") == [(pytest.approx(24, rel=0.3),)] * 7


def test_forecast_does_not_treat_regular_bulk_sales_as_outliers(spark, tmp_path):
    sales = [
        make_event(day, "SALE", -10_001, ingest_ts=timestamp_at(days=day))
        for day in range(28)
    ]

    forecast_df = forecast.forecast_demand(
        spark, write(tmp_path / "log", sales), tmp_path / "model"
    )
    assert (
        rows(forecast_df, "forecast_units") == [(pytest.approx(10_001, rel=0.01),)] * 7
    )


def test_stockout_model_meets_auc_threshold_and_is_saved(spark, tmp_path, events_path):
    auc = area_under_roc(
        rows(
            stockout.predict_stockouts(spark, events_path, tmp_path), "risk", "ran_out"
        )
    )

    assert auc >= 0.75
    model = get_latest_model(spark, tmp_path)
    assert model.report["area_under_roc"] == pytest.approx(auc, abs=0.005)
    assert PipelineModel.load(model.path).stages[-1].numFeatures == len(
        stockout.FEATURES
    )


def test_stockout_model_covers_in_stock_keys_without_holdout_leakage(
    spark, tmp_path, awkward_dir, cutoff, with_other_last_week
):
    labelled_keys = run_reference_sql("stock_history", awkward_dir).aggregate(
        f"record_key, arg_max(on_hand, seq) FILTER (posted_ts < '{cutoff}') AS stock,"
        f" bool_or(posted_ts >= '{cutoff}' AND on_hand = 0)"
    )
    result_df = stockout.predict_stockouts(
        spark, INVENTORY_EVENTS.path(awkward_dir), tmp_path
    )
    perturbed_df = stockout.predict_stockouts(
        spark, with_other_last_week(lambda row: {"quantity_delta": 500}), tmp_path
    )

    assert rows(result_df.drop("risk")) == sorted(
        labelled_keys.filter("stock > 0").fetchall()
    )
    assert rows(result_df, "record_key", "risk") == rows(
        perturbed_df, "record_key", "risk"
    )


def test_release_model_meets_auc_threshold(spark, tmp_path, events_path):
    auc = area_under_roc(
        rows(release.predict_releases(spark, events_path, tmp_path), "risk", "released")
    )

    assert auc >= 0.62
    assert get_latest_model(spark, tmp_path).report["area_under_roc"] == pytest.approx(
        auc, abs=0.005
    )


def test_release_model_covers_new_reservations_without_label_leakage(
    spark, tmp_path, awkward_dir, cutoff, with_other_last_week
):
    def replace_release_with_fulfillment(row):
        return {"event_type": "FULFILLMENT"} if row["event_type"] == "RELEASE" else {}

    reservation_filter = "FILTER (event_type = 'RESERVATION')"
    reservations = run_reference_sql("reservation_moves", awkward_dir).aggregate(
        f"min(seq) {reservation_filter}, record_key, bool_or(event_type = 'RELEASE'), arg_min(ingest_ts, seq) {reservation_filter} AS placed",
        "correlation_id, record_key",
    )
    result_df = release.predict_releases(
        spark, INVENTORY_EVENTS.path(awkward_dir), tmp_path
    )
    perturbed_df = release.predict_releases(
        spark, with_other_last_week(replace_release_with_fulfillment), tmp_path
    )

    holdout_reservations = reservations.filter(f"placed >= '{cutoff}'").fetchall()
    assert rows(result_df.drop("risk")) == sorted(
        row[:3] for row in holdout_reservations
    )
    assert rows(result_df, "seq", "risk") == rows(perturbed_df, "seq", "risk")


def test_clusters_meet_explained_variance_threshold(spark, tmp_path, events_path):
    skus_pdf = rhythm.cluster_demand(spark, events_path, tmp_path).toPandas()
    shares = np.stack(skus_pdf.weekday_shares)
    centroids = dict(
        rows(SnapshotTable(spark, tmp_path).read(), "cluster", "weekday_shares")
    )

    assert sorted(centroids) == [0, 1, 2, 3]
    assert np.allclose(shares.sum(axis=1), 1)
    within_cluster_sse = (
        (shares - np.stack(skus_pdf.cluster.map(centroids))) ** 2
    ).sum()
    assert within_cluster_sse <= 0.6 * ((shares - shares.mean(axis=0)) ** 2).sum()


def test_clustering_groups_identical_profiles_and_excludes_low_volume_skus(
    spark, tmp_path
):
    sales = [("A", 28, 0), ("B", -90, 7), ("C", 30, 6), ("small", 27, 2)]
    events = [
        make_event(seq, "SALE", units, sku=sku, ingest_ts=timestamp_at(days=day))
        for seq, (sku, units, day) in enumerate(sales)
    ]
    a, b, c = rows(
        rhythm.cluster_demand(
            spark, write(tmp_path / "log", events), tmp_path / "centres"
        )
    )

    monday = [1, 0, 0, 0, 0, 0, 0]
    sunday = [0, 0, 0, 0, 0, 0, 1]
    assert [a[:3], b[:3], c[:3]] == [
        ("A", 28, monday),
        ("B", 90, monday),
        ("C", 30, sunday),
    ]
    assert a[3] == b[3] != c[3]


def test_anomaly_ranking_flags_injected_write_offs_but_not_routinely_large_ones(
    spark, tmp_path
):
    shop_fields = {
        "sku": "pen",
        "location_id": "shop",
        "user_id": "clerk",
        "reason": "damaged",
    }
    depot_fields = {
        "sku": "sand",
        "location_id": "depot",
        "user_id": "loader",
        "reason": "spilled",
    }
    events = [
        make_event(seq, "ADJUSTMENT", -1 - seq % 2, **shop_fields) for seq in range(200)
    ]
    events += [
        make_event(seq, "ADJUSTMENT", -seq, **depot_fields) for seq in range(400, 440)
    ]
    events += [
        make_event(1000, "ADJUSTMENT", -40, **shop_fields),
        make_event(1001, "ADJUSTMENT", -400, **shop_fields),
    ]

    ranked_df = anomalies.rank_unusual_adjustments(
        spark, write(tmp_path / "log", events), tmp_path / "model"
    )
    assert rows(ranked_df, "review_rank", "seq") == [(1, 1001), (2, 1000)]


@pytest.mark.parametrize(
    "job",
    [
        forecast.forecast_demand,
        stockout.predict_stockouts,
        rhythm.cluster_demand,
        anomalies.rank_unusual_adjustments,
    ],
)
def test_returns_no_rows_without_history(spark, tmp_path, job):
    assert job(
        spark, write(tmp_path / "log", [make_event(1)]), tmp_path / "model"
    ).isEmpty()
