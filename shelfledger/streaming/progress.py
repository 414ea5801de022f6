"""Record streaming query progress and build a metrics report with alerts."""

import json
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition
from uuid import UUID

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import listener

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.sources.folders import Folder
from shelfledger.streaming.runner import StreamJob
from shelfledger.streaming.service import INTAKE_METRICS

logger = logging.getLogger(__name__)

_LAST_REPORT_TIMEOUT_SECONDS = 60

# The Spark progress fields used by the report, plus the pending row count and the error of a failed query.
_PROGRESS_SCHEMA = f"""
    name string, batchId bigint, timestamp timestamp, numInputRows bigint, batchDuration bigint,
    stateOperators array<struct<numRowsTotal: bigint, memoryUsedBytes: bigint>>,
    observedMetrics struct<{INTAKE_METRICS}: struct<received: bigint, rejected: bigint>>,
    waiting bigint, error string"""


class ProgressRecorder(listener.StreamingQueryListener):
    """Listener that writes a small JSON file for each micro-batch and each failure of a job's stages."""

    def __init__(self, job: StreamJob, progress_path: str) -> None:
        self._job = job
        self._stage_names = {stage.checkpoint_path for stage in job.stages}
        self._folder = Folder(job.spark, progress_path)
        self._folder.create()
        self._running: dict[UUID, str] = {}
        self._ended = Condition()

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name in self._stage_names:
            self._running[event.runId] = event.name

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        if progress.name in self._stage_names and "addBatch" in progress.durationMs:
            record = json.loads(progress.json)
            if progress.name == self._job.stages[0].checkpoint_path:
                record["waiting"] = sum(pending for *_, pending in self._job.status())
            self._folder.write_json(f"{progress.runId}-{progress.batchId}.json", record)

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        with self._ended:
            name = self._running.pop(event.runId, None)
            if name and event.exception:
                logger.error("%s has failed: %s", name, event.exception)
                self._folder.write_json(
                    f"{event.runId}-failure.json",
                    {"name": name, "error": event.exception},
                )
            self._ended.notify_all()

    def wait_for_last_report(self) -> None:
        """Wait for the final listener events, which Spark delivers only after a query has terminated."""
        with self._ended:
            self._ended.wait_for(
                lambda: not self._running, _LAST_REPORT_TIMEOUT_SECONDS
            )


@contextmanager
def recording(job: StreamJob, progress_path: str) -> Iterator[None]:
    """Record the job's query progress while the context is active."""
    recorder = ProgressRecorder(job, progress_path)
    job.spark.streams.addListener(recorder)
    try:
        yield
    finally:
        recorder.wait_for_last_report()
        job.spark.streams.removeListener(recorder)


def report(
    spark: SparkSession, progress_path: str, max_reject_share: float = 0.05
) -> DataFrame:
    """Return row counts, throughput, lag, state size and an ``alert`` per recorded stock service batch or failure.

    The lag of an intake batch is the number of input rows pending when it was recorded. The alert is
    'failed' for a query failure and 'rejects' for a batch whose reject rate exceeds ``max_reject_share``.
    """
    metrics_df = (
        spark.read.schema(_PROGRESS_SCHEMA)
        .json(progress_path)
        .select(
            *aliased_columns(
                stage="substring_index(name, '/', -1)",
                batch_id="batchId",
                started_ts="timestamp",
                duration_ms="batchDuration",
                rows_read="numInputRows",
                rows_per_second="try_divide(1000 * numInputRows, batchDuration)",
                rejected=f"observedMetrics.{INTAKE_METRICS}.rejected",
                lag_messages="waiting",
                state_rows="aggregate(stateOperators.numRowsTotal, 0L, (total, rows) -> total + rows)",
                state_bytes="aggregate(stateOperators.memoryUsedBytes, 0L, (total, bytes) -> total + bytes)",
                error="error",
            )
        )
    )
    alert_expr = f"""
        CASE WHEN error IS NOT NULL THEN 'failed'
             WHEN rejected > {max_reject_share}D * rows_read THEN 'rejects' END"""
    return with_columns(metrics_df, alert=alert_expr)
