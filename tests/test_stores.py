"""Tests that store writes are atomic and idempotent, and preserve data written by other runs."""

import json
from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shelfledger.sources.stores import (
    BatchLog,
    DailyPartitionedTable,
    KeyedTable,
    SnapshotTable,
)
from tests.support import rows

KEY_VALUE_SCHEMA = {"key": "string", "value": "int"}
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def pairs(spark):
    def make_pairs_df(**values):
        values_sql = ", ".join(f"('{key}', {value})" for key, value in values.items())
        return spark.sql(f"SELECT * FROM VALUES {values_sql} AS pairs(key, value)")

    return make_pairs_df


def test_append_ignores_duplicate_batch_id(spark, tmp_path, pairs):
    log = BatchLog(spark, tmp_path, KEY_VALUE_SCHEMA)
    assert rows(log.read()) == []

    log.append(0, pairs(a=1), {"note": "first"})
    log.append(0, pairs(a=2), {"note": "second"})
    log.append(1, pairs(a=3))
    assert rows(log.read()) == [("a", 1), ("a", 3)]
    assert log.notes(0) == {"note": "first"}


def test_snapshot_replace_is_atomic(spark, tmp_path, pairs):
    table = SnapshotTable(spark, tmp_path)
    old_snapshot_df = table.replace(pairs(a=1))

    with pytest.raises((PySparkException, Py4JJavaError)):
        table.replace(
            spark.range(4).selectExpr(
                "'b' AS key", "int(IF(id = 3, raise_error('lost'), id)) AS value"
            )
        )
    assert rows(table.read()) == [("a", 1)]
    assert [path.name for path in tmp_path.iterdir()] == ["version-0"]

    table.replace(pairs(c=3))
    assert rows(table.read()) == [("c", 3)]
    assert rows(old_snapshot_df) == [("a", 1)]
    assert table.superseded() == [f"{tmp_path}/version-0"]
    with pytest.raises(PySparkException, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(str(tmp_path))


def test_snapshot_table_supports_legacy_batch_directories(spark, tmp_path, pairs):
    BatchLog(spark, tmp_path, KEY_VALUE_SCHEMA).append(4, pairs(a=1))
    table = SnapshotTable(spark, tmp_path)

    assert rows(table.replace(table.read().union(pairs(b=2)))) == [("a", 1), ("b", 2)]
    assert table.superseded() == [f"{tmp_path}/batch=4"]


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, pairs):
    table = KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], compact_every=2)
    expected = {"a": 1, "z": 26}
    table.open_with(pairs(**expected))

    for batch_id, changes in enumerate(
        [{"b": 2}, {"a": 0}, {"b": 3, "c": 4}, {"a": 5}, {"c": 0}, {"d": 0}, {"b": 6}]
    ):
        table.merge(batch_id, pairs(**changes), delete_where="value = 0")
        assert dict(rows(table.read(before=batch_id))) == expected
        expected = {key: value for key, value in (expected | changes).items() if value}

    table.merge(6, pairs(b=99))
    table.open_with(pairs(y=99))
    assert dict(rows(table.read())) == expected
    assert rows(table.read(keys_of=pairs(b=0, c=0))) == [("b", 6)]
    assert not (tmp_path / "changes" / "batch=0").exists()


def test_compaction_retains_files_from_previous_runs(spark, tmp_path, pairs):
    for batch_id in range(4):
        KeyedTable(spark, tmp_path, KEY_VALUE_SCHEMA, ["key"], compact_every=1).merge(
            batch_id, pairs(a=batch_id)
        )

    assert len(list(tmp_path.glob("changes/batch=*"))) == 4


def test_replace_days_preserves_other_partitions(spark, tmp_path, pairs):
    def make_partition_df(day, **values):
        return pairs(**values).selectExpr("*", f"DATE '{day}' AS day")

    DailyPartitionedTable(spark, tmp_path, "day").replace_days(
        make_partition_df(MONDAY, a=1).union(make_partition_df(TUESDAY, b=2))
    )
    table = DailyPartitionedTable(spark, tmp_path, "day")
    table.replace_days(make_partition_df(TUESDAY, c=3))
    assert rows(table.read()) == [("a", 1, MONDAY), ("c", 3, TUESDAY)]

    table.replace_days(make_partition_df(MONDAY, d=4), clear=[TUESDAY])
    assert table.vacuum() == [
        f"{tmp_path}/version-0/day={day}" for day in (MONDAY, TUESDAY)
    ]
    assert not (tmp_path / "version-1" / f"day={TUESDAY}").exists()
    assert rows(table.read()) == [("d", 4, MONDAY)]
    assert rows(table.read([TUESDAY])) == []
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="CONFLICTING_DIRECTORY_STRUCTURES"
    ):
        spark.read.parquet(str(tmp_path))


def test_daily_table_supports_legacy_batch_directories(spark, tmp_path, pairs):
    pairs(a=1).write.parquet(f"{tmp_path}/batch=3/day={MONDAY}")
    metadata = {"schema": {**KEY_VALUE_SCHEMA, "day": "date"}, "days": {str(MONDAY): 3}}
    (tmp_path / "batch=3" / "_notes.json").write_text(json.dumps(metadata))
    table = DailyPartitionedTable(spark, tmp_path, "day")
    assert rows(table.read()) == [("a", 1, MONDAY)]

    table.replace_days(pairs(b=2).selectExpr("*", f"DATE '{TUESDAY}' AS day"))

    assert rows(table.read()) == [("a", 1, MONDAY), ("b", 2, TUESDAY)]
