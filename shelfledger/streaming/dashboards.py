"""Live dashboard metrics computed with built-in streaming aggregations and upserted into tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import DEMAND_TYPES
from shelfledger.functions.columns import aliased_columns
from shelfledger.functions.text import is_in
from shelfledger.operators import monitoring, sales
from shelfledger.operators.validation import (
    IS_VALID,
    filter_valid_events,
    with_defaults,
)
from shelfledger.sources.stores import KeyedTable
from shelfledger.sources.tables import INVENTORY_EVENTS
from shelfledger.streaming.runner import Stage, StreamJob


class HourlyMetrics(StreamJob):
    """Count received, processed, rejected and late events per ingestion hour.

    There is no watermark, so a row counts toward its hour however late it arrives. State holds one row per hour.
    """

    def __init__(
        self, spark: SparkSession, events_path: str, metrics_path: str, state_path: str
    ) -> None:
        hourly_metrics = monitoring.compute_hourly_throughput(
            INVENTORY_EVENTS.stream(spark, events_path)
        )
        self._metrics = KeyedTable(
            spark, metrics_path, dict(hourly_metrics.dtypes), ["hour_start"]
        )
        stage = Stage(hourly_metrics, self._store, f"{state_path}/hours")
        super().__init__(
            stage, inputs={INVENTORY_EVENTS.name: events_path}, outputs=[metrics_path]
        )

    def result(self) -> DataFrame:
        """Return the metrics for every hour."""
        return self._metrics.read()

    def counts(self) -> DataFrame:
        """Return the received and rejected counts from the hourly metrics."""
        return self.result().select(
            *aliased_columns(input_table=f"'{INVENTORY_EVENTS.name}'"),
            "received",
            "rejected",
        )

    def _store(self, hourly_metrics: DataFrame, batch_id: int) -> None:
        self._metrics.merge(batch_id, hourly_metrics)


class SalesWindows(StreamJob):
    """Aggregate sales per SKU over sliding event-time windows, excluding sales with implausible timestamps.

    Windows never close, because ingestion timestamps in the log can move backwards by any amount.
    """

    def __init__(
        self, spark: SparkSession, events_path: str, windows_path: str, state_path: str
    ) -> None:
        events = INVENTORY_EVENTS.stream(spark, events_path)
        windows = sales.aggregate_sliding_windows(
            sales.select_demand_events(filter_valid_events(events)).filter(
                sales.HAS_PLAUSIBLE_TIME
            )
        )
        is_excluded_sale = f"{IS_VALID} AND {is_in('event_type', DEMAND_TYPES)} AND NOT {sales.HAS_PLAUSIBLE_TIME}"
        count_aggs = aliased_columns(
            received="count(*)",
            rejected=f"count_if(NOT ({IS_VALID}))",
            left_out=f"count_if({is_excluded_sale})",
        )
        self._windows = KeyedTable(
            spark, windows_path, dict(windows.dtypes), ["sku", "window_start"]
        )
        stage = Stage.with_totals(
            windows,
            with_defaults(events).agg(*count_aggs),
            self._store,
            f"{state_path}/windows",
        )
        super().__init__(
            stage, inputs={INVENTORY_EVENTS.name: events_path}, outputs=[windows_path]
        )

    def result(self) -> DataFrame:
        """Return the aggregates for every window, including open windows."""
        return self._windows.read()

    def left_out(self) -> int:
        """Return the number of sales excluded so far for implausible timestamps."""
        return self._total("left_out")

    def counts(self) -> DataFrame:
        """Return the cumulative received and rejected counts recorded by the last batch."""
        count_literals = {
            name: f"{self._total(name)}L" for name in ("received", "rejected")
        }
        return self.spark.range(1).select(
            *aliased_columns(input_table=f"'{INVENTORY_EVENTS.name}'", **count_literals)
        )

    def _total(self, name: str) -> int:
        return self._windows.notes(self._windows.next_id() - 1).get(name, 0)

    def _store(self, windows: DataFrame, totals: DataFrame, batch_id: int) -> None:
        self._windows.merge(batch_id, windows, notes=totals.first().asDict())
