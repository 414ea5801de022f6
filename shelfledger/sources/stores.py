"""Output stores: plain Parquet in numbered directories, each committed atomically.

Nothing is overwritten in place, so readers never see a partial write and a job that fails
partway through can be safely rerun.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import Schema, to_ddl
from shelfledger.functions.columns import with_columns, aliased_columns, struct_of
from shelfledger.session import make_scratch_path
from shelfledger.sources.folders import Folder
from shelfledger.sources.tables import FOLDER_STREAM_OPTIONS

Metadata = Mapping[str, Any]

INITIAL_BATCH_ID = -1

_METADATA_FILE = "_notes.json"
_VERSION_PREFIX = "version-"


def _format_batch_dir(batch_id: int) -> str:
    return f"batch={batch_id}"


def _list_versions(folder: Folder) -> dict[int, str]:
    """Map each version number to its subdirectory name. Legacy tables use ``batch=N``."""
    matches = filter(
        None,
        (
            re.fullmatch(rf"(?:{_VERSION_PREFIX}|batch=)(\d+)", name)
            for name in folder.names()
        ),
    )
    return {int(match[1]): match[0] for match in matches}


def _read_partitions(
    spark: SparkSession, folder: Folder, names: Iterable[str], schema: Schema
) -> DataFrame:
    """Read the given subdirectories, which may span versions, deriving the ``batch`` column from their paths."""
    reader = spark.read.schema(to_ddl({**schema, "batch": "bigint"})).option(
        "ignoreInvalidPartitionPaths", "true"
    )
    paths = [folder.child(name) for name in names]
    return (
        reader.option("basePath", folder.path).parquet(*paths)
        if paths
        else reader.parquet().limit(0)
    )


@contextmanager
def split_on_disk(
    rows: DataFrame, condition: str
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Materialize ``rows`` in the shared directory for the block, yielding those matching ``condition`` and the rest."""
    spark = rows.sparkSession
    folder = Folder(spark, make_scratch_path(spark, "split"))
    flagged_df = with_columns(rows, side=f"IF({condition}, 1, 0)")
    with folder.publishing("rows") as staging_dir:
        flagged_df.write.partitionBy("side").parquet(folder.child(staging_dir))
    try:
        materialized_df = spark.read.schema(flagged_df.schema).parquet(
            folder.child("rows")
        )
        yield materialized_df.filter("side = 1").drop("side"), materialized_df.filter(
            "side = 0"
        ).drop("side")
    finally:
        folder.discard_own("rows")


class BatchLog:
    """An append-only table whose writes are idempotent by batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self.schema = schema
        self._spark = spark
        self._folder = Folder(spark, path)

    def ids(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, self._folder.partitions("batch")))

    def next_id(self) -> int:
        """Return the ID following the highest committed batch ID."""
        return max(self.ids(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return self._folder.has(_format_batch_dir(batch_id))

    def append(
        self, batch_id: int, rows: DataFrame, notes: Metadata | None = None
    ) -> None:
        """Write a batch unless it already exists. The ``notes`` metadata is committed atomically with the rows."""
        if self.has(batch_id):
            return
        with self._folder.publishing(_format_batch_dir(batch_id)) as staging_dir:
            rows.selectExpr(*self.schema).write.parquet(self._folder.child(staging_dir))
            if notes is not None:
                self._folder.write_json(f"{staging_dir}/{_METADATA_FILE}", notes)

    def notes(self, batch_id: int) -> Metadata:
        """Return a batch's metadata, or an empty mapping if the batch or its metadata does not exist."""
        metadata_file = f"{_format_batch_dir(batch_id)}/{_METADATA_FILE}"
        return (
            self._folder.read_json(metadata_file)
            if self._folder.has(metadata_file)
            else {}
        )

    def read_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the given batches, including the ``batch`` ID column."""
        return _read_partitions(
            self._spark, self._folder, map(_format_batch_dir, batch_ids), self.schema
        )

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_batches(self.ids()).drop("batch")

    def stream(self) -> DataFrame:
        """Read the table as a stream in which every micro-batch consists of complete batches."""
        self._folder.create()
        reader = self._spark.readStream.schema(to_ddl(self.schema))
        return reader.options(**FOLDER_STREAM_OPTIONS).parquet(self._folder.path)

    def discard_own_before(self, batch_id: int) -> None:
        """Delete batches before ``batch_id`` that were written by this instance."""
        for committed_id in self.ids():
            if committed_id < batch_id:
                self._folder.discard_own(_format_batch_dir(committed_id))


class SnapshotTable:
    """A table that is fully replaced on each write. The highest ``version-N`` directory is the current snapshot.

    Spark does not discover these directories as partitions, so reading the table path directly cannot mix versions.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return bool(_list_versions(self._folder))

    def replace(self, rows: DataFrame) -> DataFrame:
        """Write ``rows``, which may be derived from this table, as a new version and return the stored result."""
        version_dir = (
            f"{_VERSION_PREFIX}{max(_list_versions(self._folder), default=-1) + 1}"
        )
        with self._folder.publishing(version_dir) as staging_dir:
            rows.write.parquet(self._folder.child(staging_dir))
        return self._spark.read.schema(rows.schema).parquet(
            self._folder.child(version_dir)
        )

    def read(self) -> DataFrame:
        """Read the latest version."""
        if not (versions := _list_versions(self._folder)):
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        return self._spark.read.parquet(self._folder.child(versions[max(versions)]))

    def superseded(self) -> list[str]:
        """Return the paths of older versions, which their owner may delete once no reads are in progress."""
        return [
            self._folder.child(version_dir)
            for _, version_dir in sorted(_list_versions(self._folder).items())[:-1]
        ]


class KeyedTable:
    """A merge-on-read table with one row per key, updated by numbered batches of upserts and deletes.

    Each batch writes only changed rows. Readers merge the latest snapshot with subsequent
    changes, which are compacted into a new snapshot every ``compact_every`` batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        keys: Sequence[str],
        compact_every: int = 16,
    ) -> None:
        self.schema = schema
        self._keys = list(keys)
        self._compact_every = compact_every
        self._snapshots = BatchLog(spark, f"{path}/snapshots", schema)
        self._changes = BatchLog(
            spark, f"{path}/changes", {**schema, "deleted": "boolean"}
        )

    def exists(self) -> bool:
        """Return whether the table has any snapshot or change batch."""
        return bool(self._snapshots.ids() or self._changes.ids())

    def open_with(self, rows: DataFrame) -> None:
        """Write ``rows`` as the initial snapshot, unless the table already exists."""
        if not self.exists():
            self._snapshots.append(INITIAL_BATCH_ID, rows)

    def next_id(self) -> int:
        """Return the next batch ID."""
        return self._changes.next_id()

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been merged."""
        return batch_id < self.next_id()

    def notes(self, batch_id: int) -> Metadata:
        """Return the metadata stored with a recent batch."""
        return self._changes.notes(batch_id)

    def merge(
        self,
        batch_id: int,
        changes_df: DataFrame,
        delete_where: str = "false",
        notes: Metadata | None = None,
    ) -> None:
        """Merge a batch unless it has already been applied. The batch must have at most one row per key."""
        if self.has(batch_id):
            return
        self._changes.append(
            batch_id, with_columns(changes_df, deleted=delete_where), notes
        )
        self._compact(batch_id)

    def read(
        self, before: int | None = None, keys_of: DataFrame | None = None
    ) -> DataFrame:
        """Read the current state, or the state prior to batch ``before``, optionally only for keys in ``keys_of``."""
        snapshot_ids, change_ids = self._parts(before)
        df = self._changes.read_batches(change_ids)
        if snapshot_ids:
            df = df.unionByName(
                with_columns(
                    self._snapshots.read_batches(snapshot_ids), deleted="false"
                )
            )
        if keys_of is not None:
            df = df.join(
                keys_of.selectExpr(*self._keys).distinct(), self._keys, "left_semi"
            )
        if len(snapshot_ids) + len(change_ids) > 1:
            value_struct = struct_of(
                name for name in self._changes.schema if name not in self._keys
            )
            latest_df = df.groupBy(*self._keys).agg(
                *aliased_columns(newest=f"max_by({value_struct}, batch)")
            )
            df = latest_df.selectExpr(*self._keys, "newest.*")
        return df.filter("NOT deleted").selectExpr(*self.schema)

    def _parts(self, before: int | None) -> tuple[list[int], list[int]]:
        """Return the IDs of the latest snapshot prior to batch ``before``, if any, and the change batches between them."""
        upper_bound = float("inf") if before is None else before
        snapshot_ids = [
            batch_id for batch_id in self._snapshots.ids() if batch_id < upper_bound
        ][-1:]
        latest_snapshot_id = max(snapshot_ids, default=INITIAL_BATCH_ID)
        return snapshot_ids, [
            batch_id
            for batch_id in self._changes.ids()
            if latest_snapshot_id < batch_id < upper_bound
        ]

    def _compact(self, batch_id: int) -> None:
        """If compaction is due, snapshot the state before ``batch_id``, which a retry of that batch may still read.

        The previous snapshot and its changes are retained for in-progress reads.
        """
        snapshot_ids, change_ids = self._parts(batch_id)
        if len(change_ids) < self._compact_every:
            return
        self._snapshots.append(change_ids[-1], self.read(before=batch_id))
        for previous_snapshot_id in snapshot_ids:
            self._snapshots.discard_own_before(previous_snapshot_id)
            self._changes.discard_own_before(previous_snapshot_id + 1)


class DailyPartitionedTable:
    """A table partitioned by day, where each write replaces whole partitions and leaves the rest unchanged.

    Each write creates a ``version-N`` directory whose metadata maps every day to its current version. Reading
    the table path directly fails once there are multiple versions, rather than mixing stale and current rows.
    """

    def __init__(self, spark: SparkSession, path: str, day_column: str) -> None:
        self.day_column = day_column
        self._spark = spark
        self._folder = Folder(spark, path)

    def days(self) -> list[date]:
        """Return the dates of non-empty partitions in ascending order."""
        return sorted(map(date.fromisoformat, self._version_by_day()))

    def replace_days(self, rows: DataFrame, clear: Iterable[date] = ()) -> None:
        """Replace the partitions present in ``rows`` and drop any others listed in ``clear``."""
        cleared_days = {day.isoformat() for day in clear}
        retained_partitions = {
            day: version
            for day, version in self._version_by_day().items()
            if day not in cleared_days
        }
        version = max(_list_versions(self._folder), default=-1) + 1
        with self._folder.publishing(f"{_VERSION_PREFIX}{version}") as staging_dir:
            # Rebalance so small partitions get a single file while large ones are split across tasks.
            writer = rows.hint("rebalance", self.day_column).write.partitionBy(
                self.day_column
            )
            writer.parquet(self._folder.child(staging_dir))
            written_partitions = dict.fromkeys(
                self._folder.partitions(self.day_column, inside=staging_dir), version
            )
            metadata = {
                "schema": dict(rows.dtypes),
                "days": retained_partitions | written_partitions,
            }
            self._folder.write_json(f"{staging_dir}/{_METADATA_FILE}", metadata)

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the current rows for the given ``days``, or for all days by default."""
        metadata = self._notes()
        versions = _list_versions(self._folder)
        selected_days = (
            metadata["days"].keys()
            if days is None
            else {day.isoformat() for day in days}
        )
        partition_dirs = [
            self._day_name(versions[version], day)
            for day, version in metadata["days"].items()
            if day in selected_days
        ]
        # Spark infers an extra partition column from legacy ``batch=N`` directories, so they need a separate scan.
        dirs_by_layout = (
            [
                name
                for name in partition_dirs
                if name.startswith(_VERSION_PREFIX) == is_new_layout
            ]
            for is_new_layout in (True, False)
        )
        new_layout_df, legacy_layout_df = (
            _read_partitions(self._spark, self._folder, dirs, metadata["schema"])
            for dirs in dirs_by_layout
        )
        return new_layout_df.unionByName(legacy_layout_df).selectExpr(
            *metadata["schema"]
        )

    def vacuum(self) -> list[str]:
        """Delete superseded partitions written by this instance and return the remaining ``superseded`` paths."""
        for partition_dir in self._replaced():
            self._folder.discard_own(partition_dir)
        return self.superseded()

    def superseded(self) -> list[str]:
        """Return the paths of replaced or cleared partitions, which are no longer read and their owner may delete."""
        return [self._folder.child(partition_dir) for partition_dir in self._replaced()]

    def _replaced(self) -> list[str]:
        # List versions before reading metadata so a concurrently committed version is not treated as superseded.
        versions = _list_versions(self._folder)
        version_by_day = self._version_by_day()
        return sorted(
            self._day_name(version_dir, day)
            for version, version_dir in versions.items()
            for day in self._folder.partitions(self.day_column, inside=version_dir)
            if version_by_day.get(day) != version
        )

    def _version_by_day(self) -> dict[str, int]:
        return self._notes()["days"] if _list_versions(self._folder) else {}

    def _notes(self) -> Metadata:
        if not (versions := _list_versions(self._folder)):
            raise FileNotFoundError(f"no table has been written to {self._folder.path}")
        return self._folder.read_json(f"{versions[max(versions)]}/{_METADATA_FILE}")

    def _day_name(self, version_dir: str, day: str) -> str:
        return f"{version_dir}/{self.day_column}={day}"
