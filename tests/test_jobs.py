"""Tests for batch job outputs, failure recovery and idempotency."""

from datetime import date

import pytest

from shelfledger.domain import LEVEL_SCHEMA, REJECTED_EVENT_SCHEMA
from shelfledger.jobs import incremental, intake, levels, upkeep
from shelfledger.sources import tables
from shelfledger.sources.stores import (
    BatchLog,
    DailyPartitionedTable,
    KeyedTable,
    SnapshotTable,
)
from tests.support import (
    assert_matches_reference_sql,
    timestamp_at,
    make_event,
    rows,
    run_reference_sql,
    write,
)


def stored(spark, path, *columns):
    return rows(SnapshotTable(spark, path).read(), *columns)


def test_rebuild_overwrites_levels_and_rejects(spark, tmp_path):
    output_paths = tmp_path / "levels", tmp_path / "rejects"
    levels.rebuild_levels(
        spark,
        write(tmp_path / "old", [make_event(1, sku="old"), make_event(2, None)]),
        *output_paths,
    )
    levels.rebuild_levels(
        spark,
        write(tmp_path / "new", [make_event(3, quantity=4), make_event(4, sku="")]),
        *output_paths,
    )

    assert stored(spark, output_paths[0], "record_key", "on_hand") == [("A:L", 4)]
    assert stored(spark, output_paths[1], "seq", "reject_reason") == [(4, "sku")]


def test_events_are_applied_exactly_once_after_failure_or_rerun(
    spark, tmp_path, monkeypatch
):
    def run_job():
        result_df = incremental.apply_new_events(
            spark, f"{tmp_path}/log", tmp_path / "levels", tmp_path / "rejects"
        )
        return rows(result_df, "on_hand", "version")

    def raise_connection_error(*args, **kwargs):
        raise ConnectionError

    write(
        tmp_path / "log" / "1.parquet", [make_event(1, quantity=5), make_event(2, None)]
    )
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(KeyedTable, "merge", raise_connection_error)
        run_job()
    write(
        tmp_path / "log" / "2.parquet", [make_event(3, "SALE", 2), make_event(4, None)]
    )

    assert run_job() == run_job() == [(3, 2)]
    reject_log = BatchLog(spark, tmp_path / "rejects", REJECTED_EVENT_SCHEMA)
    assert rows(reject_log.read(), "seq") == [(2,), (4,)]
    assert reject_log.ids() == [0, 1]


def test_normalise_feeds_is_idempotent_and_quarantines_invalid_rows(
    spark, tmp_path, awkward_dir
):
    input_paths = [
        table.path(awkward_dir) for table in (*tables.FEEDS, tables.LOCATIONS)
    ]
    for _ in range(2):
        canonical_df = intake.normalise_feeds(
            spark, *input_paths, tmp_path / "canonical", tmp_path / "quarantine"
        )

    assert_matches_reference_sql(canonical_df, "feeds_to_canonical", awkward_dir)
    reject_reasons = stored(spark, tmp_path / "quarantine", "reject_reason")
    assert canonical_df.count() + len(reject_reasons) == len(
        run_reference_sql("source_union", awkward_dir)
    )
    assert set(reject_reasons) == {
        ("eventId",),
        ("sku",),
        ("locationId",),
        ("eventType",),
    }


def test_reload_overwrites_day_partition_in_event_and_dead_letter_tables(
    spark, tmp_path
):
    def write_archive(name, *payloads):
        messages = [
            {
                "seq": day,
                "record_key": "A:L",
                "payload": payload,
                "ingest_ts": timestamp_at(days=day),
            }
            for day, payload in enumerate(payloads)
        ]
        return write(tmp_path / name, messages, tables.EVENT_MESSAGES)

    sale_payload = '{"eventId":"1","eventType":"SALE","sku":"A","locationId":"L"}'
    output_paths = tmp_path / "events", tmp_path / "dead"
    intake.load_archive(spark, write_archive("first", None, None), *output_paths)
    summary_df = intake.load_archive(
        spark,
        write_archive("second", sale_payload, sale_payload),
        *output_paths,
        day=date(2025, 3, 4),
    )

    expected = [(date(2025, 3, 3), "null", 1), (date(2025, 3, 4), "SALE", 1)]
    assert rows(summary_df, "ingest_day", "outcome", "messages") == expected


def test_retention_keeps_row_at_cutoff_and_is_idempotent(spark, tmp_path):
    ingest_times = [
        timestamp_at(days=-5),
        timestamp_at(hours=12, microseconds=-1),
        timestamp_at(hours=12),
        timestamp_at(days=30, hours=12),
    ]
    write(
        tables.INVENTORY_EVENTS.path(tmp_path),
        [make_event(seq, ingest_ts=ts) for seq, ts in enumerate(ingest_times)],
    )
    for feed in tables.FEEDS:
        write(feed.path(tmp_path), [], feed)
    first_run_rows = rows(
        upkeep.enforce_retention(spark, tmp_path / "logs", data_dir=tmp_path)
    )
    on_disk_df = spark.read.option("recursiveFileLookup", "true").parquet(
        f"{tmp_path}/logs/canonical"
    )

    assert rows(on_disk_df, "seq") == [(2,), (3,)]
    assert rows(upkeep.enforce_retention(spark, tmp_path / "logs")) == first_run_rows
    assert rows(
        DailyPartitionedTable(spark, tmp_path / "logs" / "canonical", "log_day").read(),
        "seq",
    ) == [(2,), (3,)]
    assert tables.INVENTORY_EVENTS.load(spark, tmp_path).count() == len(ingest_times)
    # The second run rewrote the cutoff day's partition and must leave the first run's copy for its owner to delete.
    ((log_name, folder),) = rows(upkeep.list_expired_folders(spark, tmp_path / "logs"))
    assert log_name == "canonical" and folder.startswith(
        f"{tmp_path}/logs/canonical/version-1/log_day="
    )


def test_merge_published_levels_is_idempotent(spark, tmp_path, awkward_dir):
    paths = (
        tables.STOCK_LEVEL_LOG.path(awkward_dir),
        tmp_path,
        tables.STOCK_SNAPSHOT.path(awkward_dir),
    )
    first_df = upkeep.merge_published_levels(spark, *paths)
    second_df = upkeep.merge_published_levels(spark, *paths)

    assert rows(first_df, *LEVEL_SCHEMA) == rows(second_df, *LEVEL_SCHEMA)
    assert set(rows(second_df, "action")) == {("stale",), ("untouched",)}
