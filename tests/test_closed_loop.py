"""Tests for health monitoring, replenishment planning and return matching. Expected rows are computed by hand."""

from shelfledger.jobs import levels
from shelfledger.operators import returns
from shelfledger.plans import streams
from shelfledger.sources import tables
from shelfledger.streaming.dashboards import HourlyMetrics
from shelfledger.streaming.health import HealthMonitor
from tests.support import (
    timestamp_at,
    make_event,
    make_df,
    rows,
    run_reference_sql,
    write,
)


def test_alert_is_written_once_at_onset_even_while_job_is_down(spark, tmp_path):
    write(tmp_path / "inbox" / "1.parquet", [make_event(1), make_event(2, None)])
    job = HourlyMetrics(
        spark, *(f"{tmp_path}/{name}" for name in ("inbox", "metrics", "state"))
    )
    monitor = HealthMonitor(spark, f"{tmp_path}/checks", f"{tmp_path}/alerts")
    monitor.check({"metrics": job}, "down")
    monitor.check({"metrics": job}, "still down")
    job.run_available()

    assert rows(monitor.check({"metrics": job}, "up")) == [
        ("up", "metrics", "inventory_events", 2, 1, 0, False, True)
    ]
    assert rows(monitor.alerts.read(), "phase", "alert", "consumer_lag") == [
        ("down", "lag", 2),
        ("up", "error", 0),
    ]


def test_health_checks_reconcile_with_source_row_counts(spark, data_root):
    data_dir = f"{data_root}/sf0.001"
    checks = streams.stream_job_health(spark, data_dir).collect()

    row_counts = {
        table.name: table.load(spark, data_dir).count() for table in tables.ALL_TABLES
    }
    assert len(checks) == 12 and all(
        row.received + row.consumer_lag == row_counts[row.input_table] for row in checks
    )
    assert sorted(row.phase for row in checks if row.lag_alert) == ["stopped"] * 5
    rejected_counts = {
        row.input_table: row.rejected for row in checks if row.phase == "resumed"
    }
    assert rejected_counts["event_messages"] == len(
        run_reference_sql("stream_dead_letters", data_dir)
    )
    assert rejected_counts["inventory_events"] == len(
        run_reference_sql("dlq_events", data_dir)
    )
    quarantined_count = len(run_reference_sql("source_union", data_dir)) - len(
        run_reference_sql("feeds_to_canonical", data_dir)
    )
    assert sum(rejected_counts[feed.name] for feed in tables.FEEDS) == quarantined_count


def test_replenishment_allocates_largest_surplus_to_largest_shortfall_first(
    spark, tmp_path
):
    steps = [
        ("SALE", 29, "N1"),
        ("SALE", 12, "N2"),
        ("RECEIPT", 4, "S2"),
        ("RECEIPT", 4, "S1"),
        ("RECEIPT", 1, "S3"),
    ]
    log_path = write(
        tmp_path / "log",
        [
            make_event(seq, *step[:2], location_id=step[2])
            for seq, step in enumerate(steps)
        ],
    )

    plan_df = levels.plan_replenishment(spark, log_path, tmp_path / "plan")

    assert rows(plan_df.drop("sku")) == [
        ("N1", "S1", 4),
        ("N1", "S2", 4),
        ("N2", None, 2),
        ("N2", "S3", 1),
    ]


def test_returns_match_up_to_purchased_quantity(spark):
    steps = [
        ("RETURN", 2, "t"),
        ("SALE", -3, "t"),
        ("RETURN", 1, "t"),
        ("RETURN", 1, "t"),
        ("RETURN", 1, "other"),
    ]
    steps += [("SALE", 1, " "), ("RETURN", 1, " ")]
    events = [
        make_event(seq, *step[:2], correlation_id=step[2])
        for seq, step in enumerate(steps)
    ]

    reconciled_df = returns.match_returns_to_purchases(
        make_df(spark, [*events, events[0] | {"seq": 9}])
    )

    assert rows(reconciled_df, "seq", "sale_seq", "returned_so_far", "status") == [
        (0, 1, 2, "matched"),
        (2, 1, 3, "matched"),
        (3, 1, 4, "excess"),
        (4, None, None, "no_sale"),
        (6, None, None, "no_reference"),
    ]
