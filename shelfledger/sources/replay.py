"""Replay of stored logs as live streaming input, for backfills and simulations."""

from collections.abc import Iterator, Sequence
from functools import partial, reduce
from math import ceil
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.columns import with_columns, with_bucket_index
from shelfledger.session import make_scratch_path, run_concurrently
from shelfledger.sources.folders import Folder
from shelfledger.sources.tables import Table

MIN_DELIVERIES = 3

_COPIES_DIR = "copies"
# Up to this limit, each task may write one file per delivery. Above it, rows are shuffled by delivery first.
_MAX_DELIVERIES_WITHOUT_SHUFFLE = 8


def compute_range_boundaries(
    df: DataFrame, position: str, num_ranges: int
) -> list[int]:
    """Return values of the integer column ``position`` that split ``df`` into ``num_ranges`` similarly sized ranges."""
    probabilities = [index / num_ranges for index in range(1, num_ranges)]
    return [
        int(quantile)
        for quantile in df.approxQuantile(
            position, probabilities, relativeError=0.03 / num_ranges
        )
    ]


class LogReplay:
    """Temporary log copies, range-partitioned by ``position`` and delivered one range at a time.

    Each delivery holds up to roughly ``delivery_rows`` rows in any number of files and is published by an atomic
    rename. A stream reading the ``inbox`` therefore gets complete ranges in order and reads each in parallel.
    ``cuts`` optionally sets where each delivery after the first starts. Exiting a ``with`` block deletes the copies.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        tables: Sequence[Table],
        position: str = "seq",
        delivery_rows: int = 500_000_000,
        cuts: Sequence[int] | None = None,
    ) -> None:
        self._folder = Folder(spark, make_scratch_path(spark, "replay"))
        self._tables = tables
        log_dfs = [
            with_columns(table.load(spark, data_dir), _position=position)
            for table in tables
        ]
        if cuts is None:
            positions_df = reduce(
                DataFrame.union, (log_df.select("_position") for log_df in log_dfs)
            )
            cuts = compute_range_boundaries(
                positions_df,
                "_position",
                max(MIN_DELIVERIES, ceil(positions_df.count() / delivery_rows)),
            )
        self._deliveries = len(cuts) + 1

        def stage_deliveries(staging_dir: str, table: Table, log_df: DataFrame) -> None:
            bucketed_df = with_bucket_index(log_df, "delivery", "_position", cuts).drop(
                "_position"
            )
            if self._deliveries > _MAX_DELIVERIES_WITHOUT_SHUFFLE:
                bucketed_df = bucketed_df.hint("rebalance", "delivery")
            # Each copy is read only once, so Parquet dictionary encoding is not worth the write cost.
            writer = bucketed_df.write.option(
                "parquet.enable.dictionary", "false"
            ).partitionBy("delivery")
            writer.parquet(self._folder.child(f"{staging_dir}/waiting/{table.name}"))
            self._folder.create(f"{staging_dir}/inbox/{table.name}")

        with self._folder.publishing(_COPIES_DIR) as staging_dir:
            run_concurrently(
                spark,
                *(
                    partial(stage_deliveries, staging_dir, table, log_df)
                    for table, log_df in zip(tables, log_dfs, strict=True)
                ),
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._folder.discard_own(_COPIES_DIR)

    def inbox(self, table: Table) -> str:
        """Return the input directory that receives the table's deliveries."""
        return self._folder.child(f"{_COPIES_DIR}/inbox/{table.name}")

    def deliveries(self) -> Iterator[int]:
        """Move every table's next range into its inbox on each iteration, yielding the delivery ID."""
        for delivery_id in range(self._deliveries):
            for table in self._tables:
                partition_dir = f"{table.name}/delivery={delivery_id}"
                if self._folder.has(f"{_COPIES_DIR}/waiting/{partition_dir}"):
                    self._folder.move(
                        f"{_COPIES_DIR}/waiting/{partition_dir}",
                        f"{_COPIES_DIR}/inbox/{partition_dir}",
                    )
            yield delivery_id
