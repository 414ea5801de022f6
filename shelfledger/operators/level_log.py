"""Compact and audit the log of published stock levels, and upsert it into a table.

``messages`` is the raw log and ``decoded`` is the output of ``decode_levels(messages)``.
"""

from pyspark.sql import DataFrame

from shelfledger.domain import COUNTERS, LEVEL_SCHEMA, LEVEL_BODY_SCHEMA
from shelfledger.functions.columns import (
    with_columns,
    aliased_columns,
    struct_of,
    sum_where,
)
from shelfledger.operators import running
from shelfledger.operators.codec import decode_levels
from shelfledger.operators.fold import with_derived_quantities
from shelfledger.operators.running import OrderedGroups
from shelfledger.operators.skew import skew_aware_left_join

SERVED_LEVEL_SCHEMA = {**LEVEL_SCHEMA, "seq": "bigint"}

# Prefer the highest version of each key, breaking ties by earliest message.
_PRECEDENCE = "struct(version, ~seq)"


def compact(messages: DataFrame) -> DataFrame:
    """Return the latest raw message per key, dropping keys whose latest message is a tombstone."""
    value_struct = struct_of(
        column for column in messages.columns if column != "record_key"
    )
    latest = messages.groupBy("record_key").agg(
        *aliased_columns(last=f"max_by({value_struct}, seq)")
    )
    return latest.selectExpr("record_key", "last.*").filter("payload IS NOT NULL")


def get_last_published_levels(decoded: DataFrame) -> DataFrame:
    """Return the latest readable level per key regardless of version, excluding keys deleted afterwards."""
    value_struct = struct_of(
        ["status", *(column for column in LEVEL_SCHEMA if column != "record_key")]
    )
    readable = decoded.filter("status != 'unreadable'")
    latest = readable.groupBy("record_key").agg(
        *aliased_columns(last=f"max_by({value_struct}, seq)")
    )
    return (
        latest.selectExpr("record_key", "last.*").filter("status = 'ok'").drop("status")
    )


def get_highest_versions(levels: DataFrame) -> DataFrame:
    """Return the highest-version level per key, breaking ties by lowest ``seq`` as optimistic locking would."""
    value_struct = struct_of(
        column for column in SERVED_LEVEL_SCHEMA if column != "record_key"
    )
    highest_versions = levels.groupBy("record_key").agg(
        *aliased_columns(best=f"max_by({value_struct}, {_PRECEDENCE})")
    )
    return highest_versions.selectExpr("record_key", "best.*")


def get_latest_tombstones(tombstones: DataFrame) -> DataFrame:
    """Return the sequence number of each key's latest tombstone as ``tombstone_seq``."""
    return tombstones.groupBy("record_key").agg(
        *aliased_columns(tombstone_seq="max(seq)")
    )


def compute_served_levels(messages: DataFrame) -> DataFrame:
    """Compute a subscriber's state after consuming the log: each key's highest version since its last tombstone."""
    live_messages = _filter_after_last_tombstone(
        messages.filter("payload IS NOT NULL"),
        get_latest_tombstones(messages.filter("payload IS NULL")),
    )
    return get_highest_versions(decode_levels(live_messages).filter("status = 'ok'"))


def compact_level_messages(decoded: DataFrame) -> DataFrame:
    """Compact each key's messages to a ``deletes`` flag and the highest version, if any, after its last tombstone."""
    tombstones = get_latest_tombstones(decoded.filter("status = 'tombstone'"))
    updates = get_highest_versions(
        _filter_after_last_tombstone(
            decoded.filter("status = 'ok'").selectExpr(*SERVED_LEVEL_SCHEMA), tombstones
        )
    )
    return with_columns(
        updates.join(tombstones, "record_key", "full"),
        deletes="tombstone_seq IS NOT NULL",
    )


def upsert_by_version(stored: DataFrame, decoded: DataFrame) -> DataFrame:
    """Upsert published levels into ``stored``, replacing a row only when the incoming version is higher.

    ``action`` records the outcome for each key. Tombstones are ignored, so nothing is deleted.
    """
    body_struct = struct_of(LEVEL_BODY_SCHEMA)
    updates = get_highest_versions(decoded.filter("status = 'ok'")).selectExpr(
        "record_key", f"{body_struct} AS offered"
    )
    joined = stored.selectExpr("record_key", f"{body_struct} AS stored").join(
        updates, "record_key", "full"
    )
    action_expr = """
        CASE WHEN stored IS NULL THEN 'inserted'
             WHEN offered IS NULL THEN 'untouched'
             WHEN offered.version > stored.version THEN 'updated'
             ELSE 'stale' END"""
    merged = with_columns(
        with_columns(joined, action=action_expr),
        kept="IF(action IN ('inserted', 'updated'), offered, stored)",
    )
    return with_derived_quantities(
        merged.selectExpr("record_key", "kept.*", "action")
    ).selectExpr(*LEVEL_SCHEMA, "action")


def detect_level_drift(stored: DataFrame, messages: DataFrame) -> DataFrame:
    """Compare ``stored`` levels with a log subscriber's expected state and classify each key in ``verdict``."""
    comparison_struct = f"struct(version, {struct_of(COUNTERS)} AS counters)"
    joined = (
        stored.selectExpr("record_key", f"{comparison_struct} AS stored")
        .join(
            compute_served_levels(messages).selectExpr(
                "record_key", f"{comparison_struct} AS served"
            ),
            "record_key",
            "full",
        )
        .join(
            get_latest_tombstones(messages.filter("payload IS NULL")),
            "record_key",
            "left",
        )
    )
    verdict_expr = """
        CASE WHEN stored IS NULL THEN 'only_published'
             WHEN served IS NULL AND tombstone_seq IS NOT NULL THEN 'deleted'
             WHEN served IS NULL THEN 'only_stored'
             WHEN stored.version < served.version THEN 'behind'
             WHEN stored.version > served.version THEN 'ahead'
             WHEN stored.counters != served.counters THEN 'diverged'
             ELSE 'same' END"""
    return joined.select(
        "record_key",
        *aliased_columns(
            verdict=verdict_expr,
            stored_version="stored.version",
            published_version="served.version",
            on_hand_gap="coalesce(served.counters.on_hand, 0) - coalesce(stored.counters.on_hand, 0)",
        ),
    )


def audit_versions(messages: DataFrame) -> DataFrame:
    """Count duplicate, conflicting, regressed and skipped versions between consecutive levels of each key."""
    decoded = with_columns(decode_levels(messages), counters=struct_of(COUNTERS))
    # Tombstones have no version, so comparisons involving them evaluate to null and are not counted.
    readable_level_expr = "IF(status != 'unreadable', struct(version, counters), NULL)"
    with_previous = OrderedGroups(messages).running(
        decoded, earlier=running.previous_non_null(readable_level_expr)
    )
    return with_previous.groupBy("record_key").agg(
        *aliased_columns(
            messages="count(*)",
            tombstones="count_if(status = 'tombstone')",
            unreadable="count_if(status = 'unreadable')",
            repeats="count_if(version = earlier.version AND counters = earlier.counters)",
            conflicts="count_if(version = earlier.version AND counters != earlier.counters)",
            regressions="count_if(version < earlier.version)",
            skipped_versions=sum_where(
                "version - earlier.version - 1", "version > earlier.version"
            ),
        )
    )


def _filter_after_last_tombstone(df: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Keep the rows after each key's last tombstone, and all rows of keys without one."""
    joined = skew_aware_left_join(df, tombstones, ["record_key"], row_id="seq")
    return joined.filter("tombstone_seq IS NULL OR seq > tombstone_seq").drop(
        "tombstone_seq"
    )
