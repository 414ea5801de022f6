"""Out-of-stock and back-in-stock alert detection."""

from pyspark.sql import DataFrame

from shelfledger.domain import Schema
from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.operators import running
from shelfledger.operators.running import OrderedGroups

ALERT_SCHEMA: Schema = {
    "seq": "bigint",
    "record_key": "string",
    "alert": "string",
    "on_hand": "bigint",
    "version": "bigint",
    "event_ts": "timestamp",
}
STOCK_STATE_SCHEMA: Schema = {
    "record_key": "string",
    "on_hand": "bigint",
    "version": "bigint",
    "had_stock": "boolean",
}

_MIN_SEQ = f"{-(2**63)}L"


def detect_stock_alerts(
    movements: DataFrame, initial_state: DataFrame, groups: OrderedGroups | None = None
) -> DataFrame:
    """Return the ``movements`` (events with a ``d_on_hand`` delta) that trigger an ``alert``.

    The alert is 'out' when stock falls to zero and 'back' when it rises from zero, except the first time
    a key is stocked. ``initial_state`` has one ``STOCK_STATE_SCHEMA`` row per key with earlier events.
    """
    seed_rows = initial_state.select(
        "record_key",
        *aliased_columns(
            seq=_MIN_SEQ, d_on_hand="on_hand", weight="version", adds="had_stock"
        ),
    )
    deltas = with_columns(movements, weight="1L", adds="d_on_hand > 0").unionByName(
        seed_rows, allowMissingColumns=True
    )
    running_totals = (groups or OrderedGroups(movements)).running(
        deltas,
        on_hand_before=running.level_before("d_on_hand"),
        version=running.total("weight"),
        additions=running.total("IF(adds, 1L, 0L)"),
    )
    alert_expr = """
        CASE WHEN on_hand_before > 0 AND on_hand = 0 THEN 'out'
             WHEN on_hand_before = 0 AND on_hand > 0 AND additions > 1 THEN 'back' END"""
    updated_levels = with_columns(
        running_totals, on_hand="greatest(on_hand_before + d_on_hand, 0)"
    )
    return (
        with_columns(updated_levels, alert=alert_expr)
        .filter("alert IS NOT NULL")
        .selectExpr(*ALERT_SCHEMA)
    )
