"""Tests for streaming jobs across micro-batches, failures and restarts. test_queries checks results on full logs."""

import json
import os
from dataclasses import replace
from itertools import count
from pathlib import Path

import pytest

from shelfledger.operators import skew
from shelfledger.sources import tables
from shelfledger.sources.replay import LogReplay
from shelfledger.streaming import drill, progress
from shelfledger.streaming.channels import SkuAvailability, StockoutAlerts
from shelfledger.streaming.dashboards import HourlyMetrics, SalesWindows
from shelfledger.streaming.matching import TransferMatching
from shelfledger.streaming.subscriber import LevelSubscriber
from shelfledger.streaming.timeouts import ReservationTimeouts
from tests.support import timestamp_at, make_event, rows, write


class StreamJobHarness:
    """Runs a streaming job one batch at a time, rebuilding it for each batch to simulate a restart."""

    def __init__(
        self,
        spark,
        base_dir,
        job_type,
        *outputs,
        table=tables.INVENTORY_EVENTS,
        **options,
    ):
        self._inbox = base_dir / "inbox"
        self._table = table
        self._numbers = count()
        self.build = lambda: job_type(
            spark,
            *(f"{base_dir}/{name}" for name in ("inbox", *outputs, "state")),
            **options,
        )

    def deliver(self, records):
        write(self._inbox / f"{next(self._numbers)}.parquet", records, self._table)

    def feed(self, *records, crash=False):
        """Process a batch and return the job. If ``crash`` is set, first fail between the write and the commit."""
        self.deliver(records)
        if crash:
            drill.fail_before_commit(self.build())
        job = self.build()
        job.run_available()
        return job


def make_message(seq, event_type="RECEIPT", quantity=1, event_id=None):
    key_fields = {"sku": "A", "locationId": "L"}
    payload = {
        "eventId": event_id or f"e{seq}",
        "eventType": event_type,
        **key_fields,
        "quantityDelta": quantity,
    }
    return {
        "seq": seq,
        "record_key": "A:L",
        "payload": json.dumps(payload),
        "ingest_ts": timestamp_at(minutes=seq),
    }


def published(seq, key="A:L", **level):
    return {
        "seq": seq,
        "record_key": key,
        "payload": json.dumps(level) if level else None,
    }


def test_injected_failure_leaves_uncommitted_output(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, HourlyMetrics, "metrics")
    harness.deliver([make_event(1)])
    drill.fail_before_commit(harness.build())
    assert rows(harness.build().result(), "received") == [(1,)]
    assert not list(tmp_path.glob("state/*/commits/0"))

    harness.feed(make_event(2, ingest_ts=timestamp_at(days=3)))
    metrics_df = harness.feed(make_event(3, None)).result()
    assert rows(metrics_df, "hour_start", "received", "rejected") == [
        (timestamp_at(), 2, 1),
        (timestamp_at(days=3), 1, 0),
    ]


def test_processes_backfilled_file_with_old_mtime(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, HourlyMetrics, "metrics")
    harness.feed(make_event(1))
    os.utime(write(tmp_path / "inbox" / "backfill.parquet", [make_event(2)]), (0, 0))

    assert rows(harness.feed(make_event(3)).result(), "received") == [(3,)]


def test_subscriber_ignores_stale_versions_until_tombstone(spark, tmp_path):
    harness = StreamJobHarness(
        spark,
        tmp_path,
        LevelSubscriber,
        "serving",
        "quarantine",
        table=tables.STOCK_LEVEL_LOG,
    )
    harness.feed(
        *(
            published(seq, key, version=5)
            for seq, key in enumerate(["stale", "gone", "reborn"])
        )
    )
    updates = [
        published(3, "stale", version=5),
        published(4, "gone"),
        published(5, "reborn"),
    ]
    subscriber = harness.feed(
        *updates,
        published(6, "reborn", version=1),
        published(7, "stale", version="?"),
        crash=True,
    )

    assert rows(subscriber.result(), "record_key", "version", "seq") == [
        ("reborn", 1, 6),
        ("stale", 5, 0),
    ]
    assert rows(subscriber.quarantine.read(), "seq") == [(7,)]


def test_alerts_alternate_within_and_across_batches(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, StockoutAlerts, "alerts")
    harness.feed(
        make_event(1, "SALE"),
        make_event(2),
        make_event(3, "SALE", 9),
        make_event(4, "SALE", sku="B"),
    )
    alerts_df = harness.feed(
        make_event(5, quantity=2),
        make_event(6, "RESERVATION", 2),
        make_event(7, sku="B"),
        crash=True,
    ).result()

    assert rows(alerts_df, "seq", "alert", "on_hand", "version") == [
        (3, "out", 0, 3),
        (5, "back", 2, 4),
        (6, "out", 0, 5),
    ]


def test_alerts_sample_hot_keys_once_per_batch_unless_restarted(
    spark, tmp_path, tiny_slices, monkeypatch
):
    def spy_size_sample(*args, original=skew.size_sample):
        samples.append(original(*args))
        return samples[-1]

    def make_alternating_events(seqs):
        return [
            make_event(seq, "SALE" if seq % 2 else "RECEIPT", event_id="again")
            for seq in seqs
        ]

    samples = []
    monkeypatch.setattr(skew, "size_sample", spy_size_sample)
    harness = StreamJobHarness(spark, tmp_path, StockoutAlerts, "alerts")
    harness.feed(*make_alternating_events(range(20)), make_event(-1, record_key=None))
    assert len(samples) == 1

    harness.deliver(make_alternating_events(range(20, 40)))
    harness.build().stages[0].start(availableNow=True).awaitTermination()
    restarted_job = harness.build()
    restarted_job.run_available()
    assert len(samples) == 3
    assert rows(restarted_job.result(), "seq", "alert") == [
        (seq, "out" if seq % 2 else "back") for seq in range(1, 40)
    ]


def test_sku_totals_update_after_each_batch(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, SkuAvailability, "totals")

    job = harness.feed(
        make_event(1, quantity=5), make_event(2, quantity=3, location_id="M")
    )
    assert rows(job.result()) == [("A", 8, 0, 8, 2, 2)]
    assert rows(harness.feed(make_event(3, "RESERVATION", 7), crash=True).result()) == [
        ("A", 3, 7, 3, 2, 1)
    ]


def test_sales_with_out_of_range_event_times_are_counted_separately(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, SalesWindows, "windows")
    harness.feed(
        make_event(1, "SALE", -2),
        make_event(2, "SALE", event_ts=timestamp_at(days=900)),
    )
    job = harness.feed(
        make_event(
            3, "SALE", 3, event_ts=timestamp_at(), ingest_ts=timestamp_at(hours=48)
        ),
        make_event(4, "SALE", event_ts=timestamp_at(days=-3)),
    )

    assert rows(job.result(), "window_start", "units") == [
        (timestamp_at(hours=hour), 5) for hour in (-18, -12, -6, 0)
    ]
    assert job.left_out() == 2
    assert job.status() == [("inventory_events", 4, 0, 0)]


def test_idle_reservation_times_out_and_late_event_corrects_release(spark, tmp_path):
    def make_order_event(seq, event_type, quantity, order_id, hour):
        return make_event(
            seq,
            event_type,
            quantity,
            correlation_id=order_id,
            ingest_ts=timestamp_at(hours=hour),
        )

    harness = StreamJobHarness(spark, tmp_path, ReservationTimeouts, "releases")
    reservations = [
        make_order_event(1, "RESERVATION", 5, "o1", 0),
        make_order_event(2, "RESERVATION", 2, "o2", 0),
    ]
    assert (
        harness.feed(*reservations, make_event(3, ingest_ts=timestamp_at(hours=24)))
        .result()
        .isEmpty()
    )

    releases_df = harness.feed(
        make_event(4, None, ingest_ts=timestamp_at(days=9))
    ).releases.read()
    columns = "correlation_id", "event_type", "sku", "quantity_delta"
    assert rows(releases_df, *columns) == [
        ("o1", "RELEASE", "A", 5),
        ("o2", "RELEASE", "A", 2),
    ]

    late_events = [
        make_order_event(5, "FULFILLMENT", 1, "o1", 24),
        make_order_event(6, "RELEASE", 2, "o2", 3),
    ]
    job = harness.feed(
        *late_events, make_order_event(7, "FULFILLMENT", 4, "o1", 25), crash=True
    )
    assert rows(job.result()) == [("o1", "A:L", timestamp_at(hours=24), 4)]
    corrections_df = job.releases.read().join(
        releases_df.selectExpr("event_id AS corrects"), "corrects"
    )
    assert rows(
        corrections_df,
        "correlation_id",
        "event_type",
        "quantity_delta",
        "release_units",
        "reason",
    ) == [
        ("o1", "RESERVATION", 1, 4, "corrected"),
        ("o2", "RESERVATION", 2, 0, "withdrawn"),
    ]
    assert (
        len(set(rows(job.releases.read(), "event_id")))
        == job.releases.read().count()
        == 4
    )


def test_out_of_order_reservation_moves_salted_order_deadline_earlier(spark, tmp_path):
    def make_order_event(seq, event_type, quantity, hour):
        return make_event(
            seq,
            event_type,
            quantity,
            correlation_id="o",
            ingest_ts=timestamp_at(hours=hour),
        )

    first_batch = [
        make_order_event(1, "RESERVATION", 5, 10),
        make_order_event(2, "RELEASE", 1, 20),
        make_order_event(3, "FULFILLMENT", 4, 30),
    ]
    second_batch = [
        make_order_event(4, "RESERVATION", 2, 0),
        make_event(5, ingest_ts=timestamp_at(days=2)),
    ]
    harness = StreamJobHarness(
        spark, tmp_path, ReservationTimeouts, "releases", moves_per_salt=1
    )
    (tmp_path / "inbox").mkdir()
    job = harness.build()
    job.run_through(map(harness.deliver, [first_batch, second_batch]))

    assert rows(job.releases.read(), "event_ts", "quantity_delta", "corrects") == [
        (timestamp_at(hours=24), 6, None)
    ]
    with pytest.raises(ValueError, match="moves_per_salt"):
        StreamJobHarness(spark, tmp_path, ReservationTimeouts, "releases").build()


@pytest.mark.parametrize(
    "job_type, outputs, table",
    [
        (StockoutAlerts, ["output"], tables.INVENTORY_EVENTS),
        (SkuAvailability, ["output"], tables.INVENTORY_EVENTS),
        (LevelSubscriber, ["output", "quarantine"], tables.STOCK_LEVEL_LOG),
    ],
)
def test_updates_state_only_for_keys_in_batch(
    spark, tmp_path, job_type, outputs, table
):
    def make_record(seq):
        key = f"K{seq % 1000}"
        return (
            published(seq, key, version=seq + 1)
            if job_type is LevelSubscriber
            else make_event(seq, sku=key)
        )

    def write_batches():
        yield harness.deliver(map(make_record, range(1000)))
        process_all_available()
        # Deliberately corrupt the stored files so that the next batch fails if it reads any of them.
        for path in [
            *tmp_path.glob("output/**/*.parquet"),
            *tmp_path.glob("state/**/*.parquet"),
        ]:
            path.write_bytes(b"no longer Parquet")
        yield harness.deliver(map(make_record, range(1000, 1010)))
        batch_progress.extend(process_all_available())

    def process_all_available():
        active_queries = {query.name: query for query in spark.streams.active}
        queries = [active_queries[stage.checkpoint_path] for stage in job.stages]
        for query in queries:
            query.processAllAvailable()
        return [
            batch
            for query in queries
            for batch in query.recentProgress
            if batch.batchId and batch.numInputRows
        ]

    harness = StreamJobHarness(spark, tmp_path, job_type, *outputs, table=table)
    batch_progress = []
    (tmp_path / "inbox").mkdir()
    job = harness.build()
    job.run_through(write_batches())

    assert [batch.numInputRows for batch in batch_progress] == [10] * len(job.stages)
    state_metrics = {
        (state.numRowsUpdated, state.numRowsTotal)
        for batch in batch_progress
        for state in batch.stateOperators
    }
    assert state_metrics == {(10, 1000)}


def test_overdue_transfer_is_flagged_until_matched_by_late_event(spark, tmp_path):
    def make_transfer_event(seq, event_type, day):
        return make_event(
            seq, event_type, correlation_id="t", ingest_ts=timestamp_at(days=day)
        )

    harness = StreamJobHarness(spark, tmp_path, TransferMatching, "matches")

    assert (
        harness.feed(
            make_transfer_event(1, "TRANSFER_OUT", 0), make_transfer_event(2, "SALE", 7)
        )
        .result()
        .isEmpty()
    )
    assert rows(
        harness.feed(make_transfer_event(3, "TRANSFER_IN", 30)).result(),
        "out_seq",
        "in_seq",
    ) == [(1, None)]
    job = harness.feed(
        make_transfer_event(4, "TRANSFER_IN", 7),
        make_transfer_event(5, "TRANSFER_IN", -1),
        make_transfer_event(6, "TRANSFER_IN", -2),
        crash=True,
    )
    assert rows(job.result(), "out_seq", "in_seq") == [(1, 4), (1, 5)]


def test_computes_lag_without_reading_processed_files(spark, tmp_path, request):
    spark.conf.set(
        compact_interval_key := "spark.sql.streaming.fileSource.log.compactInterval",
        "2",
    )
    request.addfinalizer(lambda: spark.conf.unset(compact_interval_key))
    harness = StreamJobHarness(spark, tmp_path, SalesWindows, "windows")
    write(tmp_path / "inbox" / "day 1" / "[a]{b}%20ü.parquet", [make_event(0)])
    for batch in ([make_event(1), make_event(1)], [], [make_event(2, record_key=None)]):
        job = harness.feed(*batch)
    # Deliberately corrupt the processed files so that the lag calculation fails if it opens any of them.
    for path in (tmp_path / "inbox").rglob("*.parquet"):
        path.write_bytes(b"no longer Parquet")
    assert job.status() == [("inventory_events", 4, 1, 0)]

    write(
        tmp_path / "inbox" / "day 2" / "[a]{b}%20ü.parquet",
        [make_event(3), make_event(3)],
    )
    harness.deliver([make_event(4, None)])
    harness.deliver([])
    assert harness.build().status() == [("inventory_events", 4, 1, 3)]


def test_uncommitted_rows_are_not_counted_as_both_received_and_pending(spark, tmp_path):
    harness = StreamJobHarness(spark, tmp_path, HourlyMetrics, "metrics")
    harness.feed(make_event(1))
    harness.deliver([make_event(2), make_event(3)])
    drill.fail_before_commit(harness.build())
    harness.deliver([make_event(4)])

    assert harness.build().status() == [("inventory_events", 3, 0, 1)]


def test_replay_delivers_rows_exactly_once_in_consecutive_ranges(spark, awkward_dir):
    all_rows = rows(tables.INVENTORY_EVENTS.load(spark, awkward_dir), "seq")
    with LogReplay(
        spark, awkward_dir, [tables.INVENTORY_EVENTS], delivery_rows=len(all_rows) // 10
    ) as replay:
        input_dir = replay.inbox(tables.INVENTORY_EVENTS)
        snapshots = [
            rows(spark.read.parquet(input_dir), "seq") for _ in replay.deliveries()
        ]

    assert not Path(input_dir).exists()
    assert all(snapshot == all_rows[: len(snapshot)] for snapshot in snapshots)
    assert len({len(snapshot) for snapshot in snapshots}) == 10
    assert snapshots[-1] == all_rows
