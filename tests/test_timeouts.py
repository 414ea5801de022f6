"""Tests for the query plan that ReservationTimeouts uses to find expired reservations in each micro-batch."""

import re

from shelfledger.streaming.relay import InterStageLog
from shelfledger.streaming.timeouts import ReservationTimeouts
from tests.support import timestamp_at, make_event, rows
from tests.test_streaming import StreamJobHarness


def test_expired_reservations_are_aggregated_once_despite_duplicates(
    spark, tmp_path, monkeypatch
):
    def spy_send(log, batch_id, entries, original=InterStageLog.send):
        if "salt" in entries.columns:
            plans.append(entries._jdf.queryExecution().optimizedPlan().toString())
        original(log, batch_id, entries)

    def make_reservation(seq, order_id, hour, units=2, **overrides):
        return make_event(
            seq,
            "RESERVATION",
            units,
            correlation_id=order_id,
            ingest_ts=timestamp_at(hours=hour),
            **overrides
        )

    plans = []
    monkeypatch.setattr(InterStageLog, "send", spy_send)
    expired = [
        make_reservation(1, "due", 0),
        make_reservation(2, "due", 1, event_id="e1"),
        make_reservation(3, "due", 1, units=None),
    ]
    ignored = [
        make_reservation(4, None, 0),
        make_reservation(5, " ", 0),
        make_reservation(6, "due", 0, record_key=None),
    ]
    harness = StreamJobHarness(spark, tmp_path, ReservationTimeouts, "releases")
    # The retry after the crash makes the batch store its pending deadline twice.
    harness.feed(
        *expired,
        *ignored,
        make_reservation(7, "waits", 30),
        make_reservation(8, "waits", 31),
        crash=True
    )
    job = harness.feed(make_event(9, ingest_ts=timestamp_at(days=3)))

    releases = rows(job.releases.read(), "correlation_id", "event_ts", "quantity_delta")
    assert releases == [
        ("due", timestamp_at(hours=24), 4),
        ("waits", timestamp_at(hours=54), 4),
    ]
    assert [len(re.findall(r"\bAggregate \[", plan)) for plan in plans] == [1, 1, 1]
