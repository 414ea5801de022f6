"""Tests that a deadline fires once, strictly after its timestamp, and a batch scans only the hour partitions it spans."""

from pathlib import Path

from shelfledger.functions.times import DAY, HOUR
from shelfledger.streaming.deadlines import DeadlineQueue
from tests.support import rows


def test_deadlines_fire_once_and_hour_partitions_are_pruned(spark, tmp_path):
    queue = DeadlineQueue(
        spark, tmp_path, {"deadline": "bigint"}, longest_wait=3 * HOUR
    )

    def advance(batch_id, latest_arrival, *deadlines):
        deadlines_df = spark.sql(
            f"SELECT explode(CAST(array({', '.join(map(str, deadlines))}) AS array<bigint>)) AS deadline"
        )
        return queue.advance(
            batch_id,
            deadlines_df,
            spark.sql(f"SELECT BIGINT({latest_arrival}) AS arrival"),
        )

    for _ in ("first try", "repeat"):
        assert rows(advance(0, -HOUR, -1, HOUR, 2 * HOUR).due) == []

    due_at_boundary_df = advance(1, HOUR).due
    assert rows(due_at_boundary_df) == [(-1,)]
    assert {Path(file).parent.name for file in due_at_boundary_df.inputFiles()} == {
        "due_hour=-1",
        "due_hour=1",
    }

    late_batch_result = advance(2, -DAY)
    assert (
        late_batch_result.before,
        late_batch_result.now,
        rows(late_batch_result.due),
    ) == (HOUR, HOUR, [])
    assert rows(advance(3, 1_000_000 * DAY).due) == [(HOUR,), (2 * HOUR,)]

    assert advance(4, "NULL").now == 1_000_000 * DAY
    assert not list(tmp_path.glob("due_hour=*"))
