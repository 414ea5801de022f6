"""Expire reservations that were neither shipped nor released.

The job has three stateful stages backed by Spark's state store:

1. An aggregation tracks each reservation's deadline and forwards movements up to that deadline. It emits a
   request to sum them when the deadline passes, and again for each late-arriving movement.
2. A stream-stream join buffers the movements and matches them to each request.
3. A stateful processor tracks the release for each timeout, so that changes are emitted as corrections.
"""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import RESERVATION_TYPES, Schema
from shelfledger.functions.columns import with_columns, aliased_columns, struct_of
from shelfledger.functions.times import HOUR
from shelfledger.operators import reservations
from shelfledger.operators.reservations import (
    MOVEMENT,
    PLACED,
    RESERVATION_KEY,
    RESERVED_ITEM,
)
from shelfledger.operators.skew import skew_aware_left_join
from shelfledger.operators.validation import IS_VALID, is_correlated_event
from shelfledger.session import cached, run_concurrently
from shelfledger.sources.stores import BatchLog
from shelfledger.sources.tables import INVENTORY_EVENTS
from shelfledger.streaming import processors
from shelfledger.streaming.deadlines import DeadlineQueue
from shelfledger.streaming.relay import InterStageLog
from shelfledger.streaming.runner import Stage, StreamJob, pin_state_settings

_KEY_SCHEMA: Schema = dict.fromkeys(RESERVATION_KEY, "string")
_REQUEST_SCHEMA: Schema = _KEY_SCHEMA | {"deadline": "bigint", "salts": "bigint"}
_ENTRY_SCHEMA: Schema = MOVEMENT | {
    "salt": "bigint",
    "deadline": "bigint",
    "was_due": "boolean",
}
_RELEASE_SCHEMA: Schema = {
    "sku": "string",
    "location_id": "string",
    "deadline": "bigint",
    "held_units": "bigint",
}


class ReservationTimeouts(StreamJob):
    """Emit a RELEASE event for every reservation that still holds units ``hold_hours`` after it was placed.

    Time advances with the event log's timestamps, so any event can trigger a timeout. If a late event
    has an arrival time before the deadline, a flagged correction follows the original release.
    ``releases`` is append-only, and an event ID always maps to the same content. Hot reservation keys
    are salted, with one additional salt bucket for every ``moves_per_salt`` events.
    """

    def __init__(
        self,
        spark: SparkSession,
        events_path: str,
        releases_path: str,
        state_path: str,
        hold_hours: int = 24,
        moves_per_salt: int = 20_000,
    ) -> None:
        self._hold = hold_hours * HOUR
        self.releases = BatchLog(spark, releases_path, reservations.ISSUE)
        self._deadlines = DeadlineQueue(
            spark, f"{state_path}/deadlines", _REQUEST_SCHEMA, self._hold
        )
        self._entries = InterStageLog(spark, f"{state_path}/entries", _ENTRY_SCHEMA)
        self._held = InterStageLog(
            spark, f"{state_path}/held", _KEY_SCHEMA | _RELEASE_SCHEMA
        )

        source_df = reservations.with_movement(
            INVENTORY_EVENTS.stream(spark, events_path)
        )
        flag_cols = aliased_columns(
            passed=IS_VALID,
            is_move=f"passed AND {is_correlated_event(RESERVATION_TYPES)}",
        )
        events_df = source_df.select(*MOVEMENT, *flag_cols)
        agg_cols = aliased_columns(
            deadline=f"{PLACED} + {self._hold}",
            salts=f"count(*) DIV {moves_per_salt} + 1",
        )
        deadlines_df = (
            events_df.filter("is_move").groupBy(*RESERVATION_KEY).agg(*agg_cols)
        )
        matched_df = _match_request_movements(self._entries.stream())
        releases_df = processors.advance(
            self._held.stream(),
            processors.next_release,
            _RELEASE_SCHEMA,
            RESERVATION_KEY,
        )
        super().__init__(
            Stage.with_totals(
                events_df, deadlines_df, self._take, f"{state_path}/intake"
            ),
            Stage(
                matched_df,
                self._entries.tidying(self._add_up),
                f"{state_path}/movements",
                output_mode="append",
            ),
            Stage(
                releases_df, self._held.tidying(self._issue), f"{state_path}/releases"
            ),
            inputs={INVENTORY_EVENTS.name: events_path},
            outputs=[releases_path],
        )
        pin_state_settings(
            spark, state_path, hold_hours=hold_hours, moves_per_salt=moves_per_salt
        )

    def result(self) -> DataFrame:
        """Return the deadline and released units of each expired reservation, after all corrections."""
        latest_cols = aliased_columns(
            deadline="max_by(event_ts, revision)",
            release_units="max_by(release_units, revision)",
        )
        return (
            self.releases.read()
            .groupBy(*RESERVATION_KEY)
            .agg(*latest_cols)
            .filter("release_units > 0")
        )

    def _take(
        self, events_df: DataFrame, deadlines_df: DataFrame, batch_id: int
    ) -> None:
        run_concurrently(
            self.spark,
            lambda: self._send_entries(events_df, deadlines_df, batch_id),
            lambda: self._count(batch_id, events_df, rejected="NOT passed"),
        )

    def _send_entries(
        self, events_df: DataFrame, deadlines_df: DataFrame, batch_id: int
    ) -> None:
        joined_df = skew_aware_left_join(
            events_df.filter("is_move"), deadlines_df, RESERVATION_KEY, row_id="seq"
        )
        # A deadline can only move earlier, so movements after it are safe to drop.
        with cached(
            joined_df.filter("deadline IS NULL OR arrival <= deadline")
        ) as eligible_df:
            candidates_df = eligible_df.select(*_REQUEST_SCHEMA)
            elapsed = self._deadlines.advance(
                batch_id, candidates_df.distinct(), events_df
            )
            due_df = candidates_df.filter(f"deadline < {elapsed.now}L").unionByName(
                elapsed.due_with_repeats
            )
            deduped_df = due_df.groupBy(*RESERVATION_KEY, "deadline").agg(
                *aliased_columns(salts="max(salts)")
            )
            requests_df = with_columns(
                deduped_df,
                was_due=f"deadline < {elapsed.before}L",
                salt="explode(sequence(0L, salts - 1))",
            )
            movements_df = eligible_df.selectExpr(
                *MOVEMENT, "pmod(xxhash64(seq), salts) AS salt"
            )
            self._entries.send(
                batch_id,
                movements_df.unionByName(requests_df, allowMissingColumns=True),
            )

    def _add_up(self, matched_df: DataFrame, batch_id: int) -> None:
        by_request = matched_df.groupBy(*RESERVATION_KEY, "run", "deadline", "was_due")
        totals_df = by_request.agg(
            *aliased_columns(held_units="sum(units)", placed=PLACED, item=RESERVED_ITEM)
        )
        # A request is stale if an earlier reservation event arrived while it was pending.
        valid_df = totals_df.filter(f"deadline = placed + {self._hold}").select(
            "*", "item.*"
        )
        latest_df = valid_df.groupBy(*RESERVATION_KEY).agg(
            *aliased_columns(
                last=f"max_by({struct_of([*_RELEASE_SCHEMA, 'was_due'])}, run)"
            )
        )
        self._held.send(
            batch_id,
            latest_df.select(*RESERVATION_KEY, "last.*").filter(
                "held_units > 0 OR was_due"
            ),
        )

    def _issue(self, releases_df: DataFrame, batch_id: int) -> None:
        self.releases.append(
            batch_id,
            reservations.issues(releases_df.withColumnRenamed("run", "revision")),
        )


def _match_request_movements(entries_df: DataFrame) -> DataFrame:
    """Join each request (an entry with a deadline) to the movements up to its deadline, as of its ``run``."""
    requests_df = entries_df.filter("deadline IS NOT NULL").select(
        *RESERVATION_KEY, "salt", "run", "deadline", "was_due"
    )
    movements_df = entries_df.filter("deadline IS NULL").selectExpr(
        *MOVEMENT, "salt", "run AS move_run"
    )
    return requests_df.join(movements_df, [*RESERVATION_KEY, "salt"]).filter(
        "move_run <= run AND arrival <= deadline"
    )
