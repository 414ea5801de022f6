"""Tests that a backlog is processed in bounded batches, in log order and without data loss."""

import pytest

from shelfledger.sources.backlog import Stretch, deliver_backlog, plan_batches
from shelfledger.sources.folders import Folder
from shelfledger.sources.tables import (
    EVENT_MESSAGES,
    FEEDS,
    LOCATIONS,
    STORE_FEED,
    WAREHOUSE_FEED,
)
from tests.support import timestamp_at, rows, write


def test_batches_fill_to_row_limit_without_splitting_overlapping_ranges():
    stats_by_file = {
        "a": (1, 2, 2),
        "b": (3, 4, 2),
        "wide": (5, 90, 3),
        "in": (6, 7, 2),
        "too": (8, 9, 2),
        "z": (91, 91, 1),
    }
    file_ranges = [
        Stretch(*stats, (name,)) for name, stats in reversed(stats_by_file.items())
    ]

    assert [batch.names for batch in plan_batches(file_ranges, 4)] == [
        ("a", "b"),
        ("wide", "in", "too"),
        ("z",),
    ]
    assert plan_batches([], 4) == []


def test_retry_completes_partial_delivery_before_next_batch(
    spark, tmp_path, monkeypatch
):
    for name, seq_numbers in {
        "a/wide": [1, 9],
        "b/early": [2],
        "b/late": [8],
        "b/next": [10],
    }.items():
        write(
            tmp_path / "backlog" / f"{name}.parquet",
            [{"seq": seq} for seq in seq_numbers],
            EVENT_MESSAGES,
        )
    inboxes = {name: f"{tmp_path}/inbox/{name}" for name in "ab"}
    original_move = Folder.move

    def deliver_and_list_files() -> list[list[str]]:
        deliveries = deliver_backlog(
            spark, f"{tmp_path}/backlog", inboxes, "seq", batch_rows=1
        )
        return [
            sorted(path.stem for path in tmp_path.glob("inbox/**/*.parquet"))
            for _ in deliveries
        ]

    def fail_at_second_inbox(folder, name, new_name, into=None):
        if into is not None and into.path == inboxes["b"]:
            raise OSError("lost")
        original_move(folder, name, new_name, into)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="lost"):
        patch.setattr(Folder, "move", fail_at_second_inbox)
        deliver_and_list_files()

    assert deliver_and_list_files() == [
        ["early", "late", "wide"],
        ["early", "late", "next", "wide"],
    ]
