"""Health and data quality reports for the event log and its source systems.

``raw_events`` is the unvalidated log, and ``events`` is its valid rows with defaults applied.
"""

from pyspark.sql import Column, DataFrame

from shelfledger.domain import EVENT_TYPES, EVENT_TYPES_BY_SOURCE
from shelfledger.functions.columns import with_columns, aliased_columns, sum_where
from shelfledger.functions.text import is_in, stock_key
from shelfledger.functions.times import (
    HOUR,
    micros_between,
    period_index,
    period_start,
    utc_date,
)
from shelfledger.operators.skew import skew_aware_left_join
from shelfledger.operators.validation import IS_VALID, REJECT_REASON
from shelfledger.session import checkpoint_dataframe

# Quantities are expected to be positive for inbound types and negative for outbound types.
INBOUND_TYPES = ("RECEIPT", "RETURN", "TRANSFER_IN")
OUTBOUND_TYPES = ("SALE", "TRANSFER_OUT")


def count_events_by_type(events: DataFrame) -> DataFrame:
    """Count events, units and distinct keys for each of the nine event types, with zeros for absent types."""
    counts = events.groupBy("event_type").agg(
        *aliased_columns(
            events="count(*)",
            units="sum(abs(quantity_delta))",
            keys_touched="count(DISTINCT record_key)",
        )
    )
    event_types = events.sparkSession.sql(
        f"SELECT explode(array{EVENT_TYPES}) AS event_type"
    )
    return event_types.join(counts, "event_type", "left").fillna(0)


def compute_reject_rates(raw_events: DataFrame) -> DataFrame:
    """Count rejects per day, source system and reason, and compute their share of the source's daily volume."""
    validated = with_columns(
        raw_events, ingest_day=utc_date("ingest_ts"), reject_reason=REJECT_REASON
    )
    group_keys = ["ingest_day", "source_system", "reject_reason"]
    counts = validated.groupBy(*group_keys).agg(
        *aliased_columns(messages="count(*)", first_seq="min(seq)")
    )
    with_totals = with_columns(
        counts, received="sum(messages) OVER (PARTITION BY ingest_day, source_system)"
    )
    return with_totals.filter("reject_reason IS NOT NULL").selectExpr(
        *group_keys,
        "messages AS rejects",
        "received",
        "messages / received AS reject_share",
        "first_seq",
    )


def compute_hourly_throughput(
    raw_events: DataFrame, late_threshold_micros: int = HOUR
) -> DataFrame:
    """Report received, processed, rejected and late counts and maximum lag per ingest hour. Supports streaming."""
    validated = with_columns(
        raw_events, hour_start=period_start("ingest_ts", HOUR), passed=IS_VALID
    )
    with_lag = with_columns(
        validated, lag=f"IF(passed, {micros_between('event_ts', 'ingest_ts')}, NULL)"
    )
    return with_lag.groupBy("hour_start").agg(
        *aliased_columns(
            received="count(*)",
            processed="count_if(passed)",
            rejected="count_if(NOT passed)",
            late=f"count_if(lag > {late_threshold_micros})",
            max_lag_micros="max(lag)",
        )
    )


def key_mismatches(events: DataFrame) -> DataFrame:
    """Return events whose key does not match their SKU and location, with the item they were applied to."""
    first_item_aggs = aliased_columns(
        level_sku="min_by(sku, seq)", level_location_id="min_by(location_id, seq)"
    )
    with_expected_key = events.selectExpr(
        "seq", "event_id", "record_key", f"{stock_key()} AS expected_key"
    )
    # Checkpoint both DataFrames because they are reused and much smaller than the log.
    items_by_key = checkpoint_dataframe(
        events.groupBy("record_key").agg(*first_item_aggs)
    )
    mismatches = checkpoint_dataframe(
        with_expected_key.filter("record_key != expected_key")
    )
    existing_keys = items_by_key.selectExpr(
        "record_key AS expected_key", "true AS in_use"
    )
    enriched = skew_aware_left_join(
        mismatches, existing_keys, ["expected_key"], row_id="seq"
    )
    enriched = skew_aware_left_join(
        enriched, items_by_key, ["record_key"], row_id="seq", sized_like=mismatches
    )
    return enriched.selectExpr(
        *mismatches.columns,
        "level_sku",
        "level_location_id",
        "in_use IS NOT NULL AS expected_key_exists",
    )


def partition_load(raw_events: DataFrame) -> DataFrame:
    """Report each log partition's load, hottest key and count of messages whose key is mainly in another partition."""
    key_counts = raw_events.groupBy("log_partition", "record_key").agg(
        *aliased_columns(size="count(*)")
    )
    # Each key now has at most one row per log partition, so hot keys do not skew this window.
    with_primary_partition = with_columns(
        key_counts,
        home="first(log_partition) OVER (PARTITION BY record_key ORDER BY size DESC, log_partition)",
    )
    top_key_expr = (
        "(min(struct(-size AS rank, record_key)) FILTER (WHERE record_key IS NOT NULL))"
    )
    partition_stats = with_primary_partition.groupBy("log_partition").agg(
        *aliased_columns(
            messages="sum(size)",
            null_keys=sum_where("size", "record_key IS NULL"),
            distinct_keys="count(record_key)",
            top_key=f"{top_key_expr}.record_key",
            top_key_messages=f"coalesce(-{top_key_expr}.rank, 0)",
            stray_messages=sum_where(
                "size", "record_key IS NOT NULL AND home != log_partition"
            ),
        )
    )
    return partition_stats.withColumn(
        "load_share",
        partition_stats.messages / raw_events.selectExpr("count(*)").scalar(),
    )


def count_convention_violations(
    raw_events: DataFrame, locations: DataFrame
) -> DataFrame:
    """Count valid events that violate conventions not enforced by validation, per source system and event type."""
    has_wrong_sign = (
        f"{is_in('event_type', INBOUND_TYPES)} AND quantity_delta < 0"
        f" OR {is_in('event_type', OUTBOUND_TYPES)} AND quantity_delta > 0"
    )
    count_exprs = {
        "events": "count(*)",
        "missing_quantity": "count_if(quantity_delta IS NULL)",
        "zero_quantity": "count_if(quantity_delta = 0)",
        "missing_time": "count_if(event_ts IS NULL)",
        "wrong_sign": f"count_if({has_wrong_sign})",
    }
    type_matches_source = " OR ".join(
        f"source_system <=> '{source}' AND {is_in('event_type', types)}"
        for source, types in EVENT_TYPES_BY_SOURCE.items()
    )
    by_location = (
        raw_events.filter(IS_VALID)
        .groupBy("source_system", "event_type", "location_id")
        .agg(*aliased_columns(**count_exprs))
    )
    joined = by_location.join(
        locations.selectExpr("location_id", "true AS listed"), "location_id", "left"
    )
    return joined.groupBy("source_system", "event_type").agg(
        *aliased_columns(
            in_family=type_matches_source,
            **{name: f"sum({name})" for name in count_exprs},
            unlisted_location=sum_where("events", "listed IS NULL"),
        )
    )


def find_event_gaps(
    events: DataFrame, now: Column, gap_threshold_micros: int = 12 * HOUR
) -> DataFrame:
    """Find ingest gaps above the threshold per source system and location. Gaps still open at ``now`` have a null end.

    Events are bucketed into periods as long as the threshold. A longer gap cannot fit inside one period, so
    only each period's first and last ingest times matter, and the window runs over periods instead of events.
    """
    events_with_source = events.filter("source_system IS NOT NULL")
    periods = (
        with_columns(
            events_with_source, period=period_index("ingest_ts", gap_threshold_micros)
        )
        .groupBy("source_system", "location_id", "period")
        .agg(*aliased_columns(first_ts="min(ingest_ts)", silent_from="max(ingest_ts)"))
    )
    gaps = with_columns(
        periods,
        silent_until="lead(first_ts) OVER (PARTITION BY source_system, location_id ORDER BY period)",
    )
    duration_expr = micros_between("silent_from", "coalesce(silent_until, now)")
    with_duration = gaps.withColumn("now", now).selectExpr(
        "source_system",
        "location_id",
        "silent_from",
        "silent_until",
        f"{duration_expr} AS silent_micros",
    )
    return with_duration.filter(f"silent_micros > {gap_threshold_micros}")
