"""Streaming jobs for the sales channels: stockout alerts and sellable totals per SKU.

Both need each key's stock level from before the batch. Each batch is reduced to one run summary per key,
and the state store supplies the opening and closing levels for only those keys.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.operators import alerts, availability, fold
from shelfledger.operators.running import OrderedGroups
from shelfledger.operators.validation import IS_VALID, with_defaults
from shelfledger.session import run_concurrently
from shelfledger.sources.stores import BatchLog, KeyedTable
from shelfledger.sources.tables import INVENTORY_EVENTS
from shelfledger.streaming import processors
from shelfledger.streaming.keepers import ProcessorKeeper
from shelfledger.streaming.relay import InterStageLog
from shelfledger.streaming.runner import Stage, StreamJob

_MOVEMENT_SCHEMA = {
    "seq": "bigint",
    "record_key": "string",
    "d_on_hand": "bigint",
    "event_ts": "timestamp",
}
_ON_HAND_RUN_SCHEMA = {
    "record_key": "string",
    "on_hand_net": fold.NET_TYPE,
    "on_hand_floor": "bigint",
    "events": "bigint",
    "additions": "bigint",
}
_ON_HAND_STATE_SCHEMA = {
    name: dtype
    for name, dtype in alerts.STOCK_STATE_SCHEMA.items()
    if name != "record_key"
}


class StockoutAlerts(StreamJob):
    """Append an alert whenever a key goes out of stock or comes back in stock."""

    def __init__(
        self, spark: SparkSession, events_path: str, alerts_path: str, state_path: str
    ) -> None:
        self._alerts = BatchLog(spark, alerts_path, alerts.ALERT_SCHEMA)
        self._moves = InterStageLog(spark, f"{state_path}/moves", _MOVEMENT_SCHEMA)
        self._runs = InterStageLog(spark, f"{state_path}/runs", _ON_HAND_RUN_SCHEMA)
        self._groups_of_last_run: dict[int, OrderedGroups] = {}
        state_updates = processors.advance(
            self._runs.stream(), processors.next_shelf, _ON_HAND_STATE_SCHEMA
        )
        super().__init__(
            Stage(
                _read_events_with_validity(spark, events_path),
                self._take,
                f"{state_path}/intake",
            ),
            Stage(
                state_updates,
                self._runs.tidying(self._moves.tidying(self._watch)),
                f"{state_path}/shelves",
            ),
            inputs={INVENTORY_EVENTS.name: events_path},
            outputs=[alerts_path],
        )

    def result(self) -> DataFrame:
        """Return all alerts."""
        return self._alerts.read()

    def _take(self, events: DataFrame, batch_id: int) -> None:
        movements = fold.with_deltas(events.filter("passed"))
        # Write the movements first: the next stage reads them as soon as it sees the batch's runs.
        self._moves.send(batch_id, movements)
        groups = OrderedGroups(movements)
        self._groups_of_last_run = {batch_id: groups}
        run_concurrently(
            self.spark,
            lambda: self._runs.send(
                batch_id,
                fold.summarize_events(
                    movements, groups, additions="IF(d_on_hand > 0, 1L, 0L)"
                ),
            ),
            lambda: self._count(batch_id, events, rejected="NOT passed"),
        )

    def _watch(self, state_updates: DataFrame, batch_id: int) -> None:
        opening_aggs = aliased_columns(
            **{name: f"min_by({name}_before, run)" for name in _ON_HAND_STATE_SCHEMA}
        )
        opening_state = (
            state_updates.groupBy("record_key")
            .agg(*opening_aggs)
            .filter("version IS NOT NULL")
        )
        run_ids = InterStageLog.runs_in(state_updates)
        # Reuse the cached groups. An extra scan to detect hot keys is only needed after a restart or a backlog.
        groups = self._groups_of_last_run.get(run_ids[0]) if len(run_ids) == 1 else None
        self._alerts.append(
            batch_id,
            alerts.detect_stock_alerts(
                self._moves.read(run_ids), opening_state, groups
            ),
        )


class SkuAvailability(StreamJob):
    """Maintain a table of per-SKU totals, summed over the latest stock level of each key."""

    def __init__(
        self, spark: SparkSession, events_path: str, totals_path: str, state_path: str
    ) -> None:
        self._totals = KeyedTable(
            spark, totals_path, availability.SKU_TOTALS_SCHEMA, ["sku"]
        )
        self._keeper = ProcessorKeeper(spark, state_path, self._send_changes)
        self._changes = InterStageLog(
            spark, f"{state_path}/changes", availability.SKU_TOTALS_SCHEMA
        )
        sum_exprs = {
            name: f"sum({name})"
            for name in availability.SKU_TOTALS_SCHEMA
            if name != "sku"
        }
        totals = (
            self._changes.stream()
            .groupBy("sku")
            .agg(*aliased_columns(**sum_exprs, run="max(run)"))
        )
        super().__init__(
            Stage(
                _read_events_with_validity(spark, events_path),
                self._take,
                f"{state_path}/intake",
            ),
            *self._keeper.stages,
            Stage(totals, self._changes.tidying(self._store), f"{state_path}/totals"),
            inputs={INVENTORY_EVENTS.name: events_path},
            outputs=[totals_path],
        )

    def result(self) -> DataFrame:
        """Return the totals for every SKU."""
        return self._totals.read()

    def _take(self, events: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._keeper.submit(batch_id, events.filter("passed")),
            lambda: self._count(batch_id, events, rejected="NOT passed"),
        )

    def _send_changes(self, levels: DataFrame, batch_id: int) -> None:
        self._changes.send(batch_id, availability.compute_sku_total_deltas(levels))

    def _store(self, totals: DataFrame, batch_id: int) -> None:
        self._totals.merge(batch_id, totals)


def _read_events_with_validity(spark: SparkSession, events_path: str) -> DataFrame:
    events = with_defaults(INVENTORY_EVENTS.stream(spark, events_path))
    return with_columns(events, passed=IS_VALID).select(*fold.INPUT_COLUMNS, "passed")
