"""Tests for the rows that transfer matching scans when joining a batch's outbound and inbound legs."""

from shelfledger.streaming.matching import TransferMatching
from tests.support import timestamp_at, make_event, rows
from tests.test_streaming import StreamJobHarness


def test_each_scan_reads_only_its_side_of_the_join(spark, tmp_path):
    def make_leg(seq, direction, transfer_id, **overrides):
        return make_event(
            seq, f"TRANSFER_{direction}", correlation_id=transfer_id, **overrides
        )

    dispatches = [make_leg(1, "OUT", "answered"), make_leg(2, "OUT", "overdue")]
    arrivals = [
        make_leg(3, "IN", "answered"),
        make_leg(4, "IN", "answered", event_id="e3", quantity=None),
        make_leg(5, "IN", "stray"),
    ]
    ignored_legs = [
        make_leg(6, "OUT", None),
        make_leg(7, "IN", None),
        make_leg(8, "OUT", ""),
        make_leg(9, "IN", "overdue", record_key=None),
    ]
    harness = StreamJobHarness(spark, tmp_path, TransferMatching, "matches")
    harness.deliver(
        [
            *dispatches,
            *arrivals,
            *ignored_legs,
            make_event(10, ingest_ts=timestamp_at(days=9)),
        ]
    )
    job = harness.build()
    job.stages[0].start(availableNow=True).awaitTermination()
    join_query = job.stages[1].start(availableNow=True)
    join_query.awaitTermination()

    assert rows(job.result(), "out_seq", "in_seq", "received") == [
        (1, 3, 1),
        (1, 4, 0),
        (2, None, None),
    ]
    # Dispatches are scanned twice: once for the join and once to find those that are due.
    assert sum(batch.numInputRows for batch in join_query.recentProgress) == 2 * len(
        dispatches
    ) + len(arrivals)
