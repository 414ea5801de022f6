"""Pass micro-batches between consecutive stages of a streaming job."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import Schema
from shelfledger.functions.columns import with_columns
from shelfledger.sources.stores import BatchLog

CLEANUP_INTERVAL_BATCHES = 16


class InterStageLog:
    """A log written by one stage and consumed by the next. The ``run`` column holds the upstream batch ID."""

    def __init__(self, spark: SparkSession, path: str, schema: Schema) -> None:
        self._log = BatchLog(spark, path, {**schema, "run": "bigint"})

    def is_unused(self) -> bool:
        """Return True if no batch was ever written. Cleanup always retains the latest run."""
        return not self._log.ids()

    def send(self, batch_id: int, df: DataFrame) -> None:
        """Append a batch to the log, skipping it if it was already written."""
        self._log.append(batch_id, with_columns(df, run=f"{batch_id}L"))

    def stream(self) -> DataFrame:
        """Read the log as a stream. A run is never split across micro-batches."""
        return self._log.stream()

    def read(self, run_ids: Iterable[int]) -> DataFrame:
        """Read the rows of the given runs. Only recent runs are retained."""
        return self._log.read_batches(run_ids).drop("batch")

    @staticmethod
    def runs_in(df: DataFrame) -> list[int]:
        """Return the distinct run IDs in a micro-batch, in ascending order."""
        return sorted(row.run for row in df.select("run").distinct().collect())

    def tidying(self, write_batch: Callable[..., None]) -> Callable[..., None]:
        """Wrap the downstream stage's batch writer with periodic cleanup to bound the size of the log.

        Every ``CLEANUP_INTERVAL_BATCHES`` micro-batches, record the latest ``run`` in the batch. Spark commits
        that batch before starting the next one, at which point earlier runs are safe to delete.
        """
        latest_run_by_batch: dict[int, int | None] = {}

        def write_and_clean_up(batch_df: DataFrame, *args: DataFrame | int) -> None:
            batch_id = args[-1]
            write_batch(batch_df, *args)
            if (run_id := latest_run_by_batch.pop(batch_id - 1, None)) is not None:
                self._log.discard_own_before(run_id)
            if (batch_id + 1) % CLEANUP_INTERVAL_BATCHES == 0:
                latest_run_by_batch[batch_id] = batch_df.selectExpr("max(run)").first()[
                    0
                ]

        return write_and_clean_up
