"""Streaming job that matches transfer dispatches to their arrivals."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import TRANSFER_TYPES, Schema
from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.functions.times import DAY
from shelfledger.operators.transfers import (
    IS_ARRIVAL,
    IS_DISPATCH,
    TRANSFER_KEY,
    join_transfer_legs,
)
from shelfledger.operators.validation import (
    IS_VALID,
    is_correlated_event,
    with_defaults,
)
from shelfledger.session import run_concurrently
from shelfledger.sources.stores import KeyedTable
from shelfledger.sources.tables import INVENTORY_EVENTS
from shelfledger.streaming.deadlines import DeadlineQueue
from shelfledger.streaming.relay import InterStageLog
from shelfledger.streaming.runner import Stage, StreamJob, pin_state_settings

MATCH_SCHEMA: Schema = {
    "out_seq": "bigint",
    "in_seq": "bigint",
    "correlation_id": "string",
    "sku": "string",
    "origin": "string",
    "destination": "string",
    "sent": "bigint",
    "received": "bigint",
}
_LEG_SCHEMA: Schema = {
    "seq": "bigint",
    "correlation_id": "string",
    "sku": "string",
    "event_type": "string",
    "location_id": "string",
    "quantity_delta": "bigint",
    "arrival": "bigint",
}


class TransferMatching(StreamJob):
    """Match each dispatch to arrivals of the same transfer from ``early_days`` before to ``late_days`` after it.

    A dispatch still unmatched when ingestion time passes its deadline gets an overdue row with null arrival
    columns. That row is deleted if an arrival timestamped within the range is received later.

    Legs are matched in a salted stream-stream join that spreads each transfer over ``salts`` squared tasks.
    A dispatch is replayed into the join when its deadline passes, and is overdue while that row has no match.
    """

    def __init__(
        self,
        spark: SparkSession,
        events_path: str,
        matches_path: str,
        state_path: str,
        early_days: int = 1,
        late_days: int = 7,
        salts: int = 4,
    ) -> None:
        self._late = late_days * DAY
        self._matches = KeyedTable(
            spark, matches_path, MATCH_SCHEMA, ["out_seq", "in_seq"]
        )
        self._deadlines = DeadlineQueue(
            spark,
            f"{state_path}/deadlines",
            _LEG_SCHEMA | {"deadline": "bigint"},
            self._late,
        )
        self._legs = InterStageLog(
            spark,
            f"{state_path}/legs",
            _LEG_SCHEMA | {"is_new": "boolean", "is_due": "boolean"},
        )
        events = with_columns(
            with_defaults(INVENTORY_EVENTS.stream(spark, events_path)),
            arrival="unix_micros(ingest_ts)",
        )
        flagged_events = events.select(
            *_LEG_SCHEMA,
            *aliased_columns(
                passed=IS_VALID,
                is_leg=f"passed AND {is_correlated_event(TRANSFER_TYPES)}",
            ),
        )

        legs = self._legs.stream()
        pairs = join_transfer_legs(
            _select_dispatches(legs),
            _select_arrivals(legs),
            early_days * DAY,
            self._late,
            salts,
        )
        pairs_and_due = pairs.unionByName(
            _select_dispatches(legs).filter("is_due"), allowMissingColumns=True
        )
        match_results = with_columns(pairs_and_due, run="greatest(out_run, in_run)")
        super().__init__(
            Stage(flagged_events, self._take, f"{state_path}/intake"),
            Stage(
                match_results,
                self._legs.tidying(self._store),
                f"{state_path}/pairs",
                output_mode="append",
            ),
            inputs={INVENTORY_EVENTS.name: events_path},
            outputs=[matches_path],
        )
        pin_state_settings(
            spark, state_path, early_days=early_days, late_days=late_days, salts=salts
        )

    def result(self) -> DataFrame:
        """Return all matched pairs and overdue dispatches."""
        return self._matches.read()

    def _take(self, events: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._send_legs(events, batch_id),
            lambda: self._count(batch_id, events, rejected="NOT passed"),
        )

    def _send_legs(self, events: DataFrame, batch_id: int) -> None:
        legs = with_columns(
            events.filter("is_leg").select(*_LEG_SCHEMA),
            deadline=f"IF({IS_DISPATCH}, arrival + {self._late}, NULL)",
        )
        deadline_window = self._deadlines.advance(
            batch_id, legs.filter(IS_DISPATCH), events
        )
        new_legs = with_columns(
            legs, is_new="true", is_due=f"deadline < {deadline_window.now}L"
        )
        # Write each join side to separate files so downstream scans can skip the other side using Parquet statistics.
        legs_by_side = new_legs.filter(IS_ARRIVAL).unionByName(
            new_legs.filter(IS_DISPATCH)
        )
        self._legs.send(
            batch_id,
            legs_by_side.unionByName(
                with_columns(deadline_window.due, is_new="false", is_due="true")
            ),
        )

    def _store(self, match_results: DataFrame, batch_id: int) -> None:
        """Update the matches table from ``match_results``: new pairs plus a null-arrival row per newly due dispatch."""
        by_dispatch = match_results.filter("is_due").groupBy(
            "out_seq", *TRANSFER_KEY, "origin", "sent"
        )
        due_dispatches = by_dispatch.agg(
            *aliased_columns(
                falls_due="any(in_seq IS NULL)", answered="any(in_seq IS NOT NULL)"
            )
        )
        overdue_or_retracted = due_dispatches.filter("falls_due != answered")
        pairs = match_results.filter("is_new AND in_seq IS NOT NULL")
        changes = pairs.unionByName(overdue_or_retracted, allowMissingColumns=True)
        self._matches.merge(batch_id, changes, delete_where="answered IS TRUE")


def _select_dispatches(legs: DataFrame) -> DataFrame:
    dispatch_cols = aliased_columns(
        out_seq="seq",
        out_micros="arrival",
        out_run="run",
        origin="location_id",
        sent="abs(quantity_delta)",
    )
    return legs.filter(IS_DISPATCH).select(
        *TRANSFER_KEY, *dispatch_cols, "is_new", "is_due"
    )


def _select_arrivals(legs: DataFrame) -> DataFrame:
    arrival_cols = aliased_columns(
        in_seq="seq",
        in_micros="arrival",
        in_run="run",
        destination="location_id",
        received="quantity_delta",
    )
    return legs.filter(IS_ARRIVAL).select(*TRANSFER_KEY, *arrival_cols)
