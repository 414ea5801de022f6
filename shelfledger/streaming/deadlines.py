"""Pending deadlines in a Parquet table partitioned by hour. Each batch reads only the partitions in its time range.

A watermark would not work here: it has millisecond precision and drops rows when ingestion time moves backwards.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import Schema, to_ddl
from shelfledger.functions.columns import with_columns
from shelfledger.functions.times import HOUR, floor_div
from shelfledger.sources.folders import Folder

_MIN_ARRIVAL_MICROS = -(1 << 62)


class DeadlineWindow(NamedTuple):
    """The maximum arrival time ``before`` a batch and ``now``, with earlier batches' rows that became ``due`` in between."""

    before: int
    now: int
    due_with_repeats: DataFrame

    @property
    def due(self) -> DataFrame:
        """The due rows, deduplicated. Callers that group anyway can skip this shuffle by using ``due_with_repeats``."""
        return self.due_with_repeats.distinct()


class DeadlineQueue:
    """Buffer rows until the maximum arrival time passes their ``deadline``. All times are epoch microseconds.

    Deadlines must be at most ``longest_wait`` ahead, which bounds the hourly partitions a batch has to check.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: Schema, longest_wait: int
    ) -> None:
        self._spark = spark
        self._schema = schema
        self._longest_wait = longest_wait
        self._folder = Folder(spark, path)
        self._opened_hours: set[int] = set()

    def advance(
        self, batch_id: int, new_rows: DataFrame, arrivals: DataFrame
    ) -> DeadlineWindow:
        """Advance to the batch's maximum ``arrival`` and store the ``new_rows`` that are not yet due.

        A retried batch stores duplicate rows, which ``DeadlineWindow.due`` deduplicates.
        """
        before = (
            self._folder.read_json(f"_through-{batch_id - 1}/arrival.json")
            if batch_id
            else _MIN_ARRIVAL_MICROS
        )
        (now,) = arrivals.selectExpr(f"greatest(max(arrival), {before}L)").first()
        partition_paths = [
            self._folder.child(name)
            for name in map(_format_hour_partition, self._hours(before, now))
            if self._folder.has(name)
        ]
        reader = self._spark.read.schema(to_ddl(self._schema))
        stored_rows = (
            reader.parquet(*partition_paths)
            if partition_paths
            else reader.parquet().limit(0)
        )

        self._store(new_rows.select(*self._schema).filter(f"deadline >= {now}L"), now)
        if not self._folder.has(f"_through-{batch_id}"):
            with self._folder.publishing(f"_through-{batch_id}") as staging_dir:
                self._folder.write_json(f"{staging_dir}/arrival.json", now)
        self._tidy(batch_id, before)
        return DeadlineWindow(
            before,
            now,
            stored_rows.filter(f"deadline >= {before}L AND deadline < {now}L"),
        )

    def _store(self, pending_rows: DataFrame, now: int) -> None:
        hours = self._hours(now, now + self._longest_wait)
        by_hour = with_columns(pending_rows, due_hour=floor_div("deadline", HOUR)).hint(
            "rebalance", "due_hour"
        )
        with self._folder.adding(map(_format_hour_partition, hours)):
            by_hour.write.mode("append").partitionBy("due_hour").parquet(
                self._folder.path
            )
        self._opened_hours.update(hours)

    def _tidy(self, batch_id: int, before: int) -> None:
        """Delete partitions and markers this instance created that are no longer needed, even to retry this batch."""
        expired_hours = {hour for hour in self._opened_hours if hour < before // HOUR}
        for name in (
            *map(_format_hour_partition, expired_hours),
            f"_through-{batch_id - 2}",
        ):
            self._folder.discard_own(name)
        self._opened_hours -= expired_hours

    def _hours(self, start: int, end: int) -> range:
        return range(start // HOUR, min(end, start + self._longest_wait) // HOUR + 1)


def _format_hour_partition(hour: int) -> str:
    return f"due_hour={hour}"
