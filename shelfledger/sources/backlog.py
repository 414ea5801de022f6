"""Backlog processing in size-bounded batches that preserve log order.

Spark's per-trigger limits select files by modification time. That can split a delivery across
batches or process events out of order, and either would change the resulting stock levels.
"""

import re
import uuid
from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import SparkSession

from shelfledger.functions.columns import aliased_columns
from shelfledger.sources.folders import Folder

# Logs are ordered by seq and raw feeds by received_ts.
_POSITION_COLUMNS = "seq bigint, received_ts timestamp"
_DELIVERY_PATTERN = re.compile(r"from--?\d+-[0-9a-f]{32}")


class Stretch(NamedTuple):
    """An inclusive range of log positions, with its row count and the directory entries that contain it."""

    first: int
    last: int
    rows: int
    names: tuple[str, ...]

    def followed_by(self, next_range: "Stretch") -> "Stretch":
        """Return this range merged with ``next_range``."""
        return Stretch(
            self.first,
            max(self.last, next_range.last),
            self.rows + next_range.rows,
            self.names + next_range.names,
        )


def deliver_backlog(
    spark: SparkSession,
    backlog_path: str,
    inbox_paths: Mapping[str, str],
    position_expr: str,
    batch_rows: int,
) -> Iterator[str]:
    """Move one range of ``position_expr`` at a time from the backlog to the inboxes, yielding each delivery's name.

    ``inbox_paths`` maps each backlog subdirectory to its inbox; an empty key refers to the backlog root.
    Deliveries are staged inside the backlog, so it remains a valid backlog after a failure. A delivery that
    reached only some inboxes is completed first. Entries without rows are left in place.
    """
    source_dirs = {
        name: Folder(spark, Folder(spark, backlog_path).child(name))
        for name in inbox_paths
    }
    inboxes = {name: Folder(spark, path) for name, path in inbox_paths.items()}

    def publish_delivery(delivery: str) -> str:
        for name, source_dir in source_dirs.items():
            if source_dir.has(delivery):
                source_dir.move(delivery, delivery, into=inboxes[name])
        return delivery

    yield from map(
        publish_delivery,
        _deliveries(source_dirs.values()) & _deliveries(inboxes.values()),
    )
    log_ranges = [
        log_range
        for name, source_dir in source_dirs.items()
        for log_range in _scan_position_ranges(spark, name, source_dir, position_expr)
    ]
    for batch in plan_batches(log_ranges, batch_rows):
        delivery = f"from-{batch.first}-{uuid.uuid4().hex}"
        for name, entry in (path.split("/") for path in batch.names):
            source_dirs[name].move(entry, f"{delivery}/{entry}")
        yield publish_delivery(delivery)


def plan_batches(log_ranges: Iterable[Stretch], batch_rows: int) -> list[Stretch]:
    """Group log ranges into consecutive batches of up to ``batch_rows`` rows.

    Overlapping ranges cannot be separated without reordering events, so their batch may exceed the limit.
    """
    merged_ranges: list[Stretch] = []
    for log_range in sorted(log_ranges):
        overlaps = merged_ranges and log_range.first <= merged_ranges[-1].last
        merged_ranges.append(
            merged_ranges.pop().followed_by(log_range) if overlaps else log_range
        )
    batches: list[Stretch] = []
    for log_range in merged_ranges:
        fits_in_batch = batches and batches[-1].rows + log_range.rows <= batch_rows
        batches.append(
            batches.pop().followed_by(log_range) if fits_in_batch else log_range
        )
    return batches


def _deliveries(folders: Iterable[Folder]) -> set[str]:
    return {
        name
        for folder in folders
        for name in folder.names()
        if _DELIVERY_PATTERN.fullmatch(name)
    }


def _scan_position_ranges(
    spark: SparkSession, name: str, source_dir: Folder, position_expr: str
) -> list[Stretch]:
    """Return one range per entry in ``source_dir``, listed as ``name/entry``, scanning only the position column."""
    if not source_dir.names():
        return []
    positions_df = (
        spark.read.schema(_POSITION_COLUMNS)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir.path)
    )
    path_segments_expr = (
        "split(regexp_replace(_metadata.file_path, '^[^/]*(//[^/]*)?/', ''), '/')"
    )
    by_entry = positions_df.groupBy(
        *aliased_columns(entry=f"{path_segments_expr}[{source_dir.depth}]")
    )
    entry_stats = by_entry.agg(
        *aliased_columns(
            first=f"min({position_expr})", last=f"max({position_expr})", rows="count(*)"
        )
    ).collect()
    return [
        Stretch(first, last, row_count, (f"{name}/{unquote(entry)}",))
        for entry, first, last, row_count in entry_stats
    ]
