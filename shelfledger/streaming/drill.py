"""Recovery drill: inject a failure between write and commit to verify that no data is lost or duplicated."""

from collections.abc import Iterator
from dataclasses import replace

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from shelfledger.functions.columns import aliased_columns
from shelfledger.operators.codec import decode_levels
from shelfledger.operators.fold import per_counter
from shelfledger.streaming.runner import Stage, StreamJob
from shelfledger.streaming.service import StockService


class PlannedStop(Exception):
    """Raised to fail a query after a batch's output is written but before the batch is committed."""


def fail_before_commit(job: StreamJob) -> None:
    """Run each stage's next batch, if any, and fail after writing its output but before committing it."""
    for stage in job.stages:
        try:
            _with_failure_after_write(stage).start(availableNow=True).awaitTermination()
        except StreamingQueryException as error:
            if PlannedStop.__name__ not in str(error):
                raise


def run_with_restarts(job: StreamJob, deliveries: Iterator[object]) -> None:
    """Run ``job`` over all ``deliveries``, with a clean stop after the first and a mid-batch failure in the second.

    The final restart has no new input, so it should write nothing.
    """
    next(deliveries, None)
    job.run_available()
    next(deliveries, None)
    fail_before_commit(job)
    job.run_through(deliveries)
    job.run_available()


def summarize_outputs_by_key(service: StockService) -> DataFrame:
    """Summarize the service's outputs per key: latest stock level, dead-letter count and duplicate version count."""
    levels = decode_levels(service.stock.sink.read())
    dead_letters = service.dead_letters.read().select("record_key", "reject_reason")
    outputs = levels.unionByName(dead_letters, allowMissingColumns=True)
    return outputs.groupBy("record_key").agg(
        *aliased_columns(
            version="coalesce(max(version), 0)",
            **per_counter("{counter}", "max_by({counter}, version)"),
            dead_lettered="count(reject_reason)",
            repeated_versions="count(version) - count(DISTINCT version)",
        )
    )


def _with_failure_after_write(stage: Stage) -> Stage:
    def write_and_fail(batch_df: DataFrame, batch_id: int) -> None:
        stage.write(batch_df, batch_id)
        raise PlannedStop(
            f"recovery drill: stopping after the output of batch {batch_id}"
        )

    return replace(stage, write=write_and_fail)
