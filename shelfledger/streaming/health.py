"""Health monitoring for all streaming jobs. It reads their persisted state, so it also works while they are down."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import Schema, to_ddl
from shelfledger.functions.columns import with_columns
from shelfledger.sources.stores import BatchLog
from shelfledger.streaming.runner import StreamJob

_METRICS_SCHEMA: Schema = {
    "phase": "string",
    "job_name": "string",
    "input_table": "string",
    "received": "bigint",
    "rejected": "bigint",
    "consumer_lag": "bigint",
}


class HealthMonitor:
    """Append every health check to ``checks``, and alerts that are new since the previous check to ``alerts``.

    An input triggers a 'lag' alert if its consumer lag exceeds ``max_lag`` rows, and an 'error' alert if its
    rejected rows exceed ``max_reject_percent`` of the rows received.
    """

    def __init__(
        self,
        spark: SparkSession,
        checks_path: str,
        alerts_path: str,
        max_lag: int = 0,
        max_reject_percent: int = 3,
    ) -> None:
        self._spark = spark
        self._rules = {
            "lag_alert": f"consumer_lag > {max_lag}",
            "error_alert": f"100 * rejected > {max_reject_percent} * received",
        }
        self.checks = BatchLog(
            spark, checks_path, _METRICS_SCHEMA | dict.fromkeys(self._rules, "boolean")
        )
        self.alerts = BatchLog(
            spark, alerts_path, {"alert": "string", **_METRICS_SCHEMA}
        )

    def check(self, jobs: Mapping[str, StreamJob], phase: str = "routine") -> DataFrame:
        """Record and return one row of metrics per job and input. ``phase`` labels the check."""
        metric_rows = [
            (phase, name, *status)
            for name, job in jobs.items()
            for status in job.status()
        ]
        check_results = with_columns(
            self._spark.createDataFrame(metric_rows, to_ddl(_METRICS_SCHEMA)).coalesce(
                1
            ),
            **self._rules,
        )
        check_id = self.checks.next_id()
        self.checks.append(check_id, check_results)
        # Also backfill alerts for earlier checks that failed before writing them.
        for pending_id in range(self.alerts.next_id(), check_id + 1):
            new_alerts = self._raised(pending_id).join(
                self._raised(pending_id - 1),
                ["job_name", "input_table", "alert"],
                "anti",
            )
            self.alerts.append(pending_id, new_alerts)
        return self.checks.read_batches([check_id]).drop("batch")

    def _raised(self, check_id: int) -> DataFrame:
        alert_types = "array_compact(array(IF(lag_alert, 'lag', NULL), IF(error_alert, 'error', NULL)))"
        return with_columns(
            self.checks.read_batches([check_id] if check_id >= 0 else []),
            alert=f"explode({alert_types})",
        )
