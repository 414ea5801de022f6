"""Compute stock levels from valid events.

Events are applied per key in arrival order, and counters are clamped at 0 after each event. This
makes the result order-dependent, so a plain sum is not enough. However, any sequence of events
transforms a counter as ``x -> max(floor, x + net)``, and composing two such functions gives another
of the same form. Spark can therefore aggregate the slices of a hot key in parallel, and apply a
batch of events to stored levels incrementally without replaying the log.

Very large sales against zero stock can overflow a 64-bit net even though the level stays 0. Such
quantities are summed as decimals, so a job fails only if a counter itself overflows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfledger.domain import (
    COUNTERS,
    COUNTER_EFFECTS,
    LEVEL_SCHEMA,
    LEVEL_BODY_SCHEMA,
)
from shelfledger.functions.columns import with_columns, aliased_columns, struct_of
from shelfledger.operators import running
from shelfledger.operators.running import OrderedGroups

INPUT_COLUMNS = (
    "seq",
    "record_key",
    "event_type",
    "sku",
    "location_id",
    "quantity_delta",
    "event_ts",
)
NET_TYPE = "decimal(38,0)"


def per_counter(name_template: str, expr_template: str) -> dict[str, str]:
    """Build one named expression per counter by substituting ``{counter}`` in both templates."""
    return {
        name_template.format(counter=counter): expr_template.format(counter=counter)
        for counter in COUNTERS
    }


def with_deltas(events: DataFrame) -> DataFrame:
    """Add each event's unclamped counter deltas: ``d_on_hand``, ``d_reserved`` and ``d_in_transit``."""
    return with_columns(
        events, **{f"d_{counter}": _delta_expr(counter) for counter in COUNTERS}
    )


def with_derived_quantities(levels: DataFrame) -> DataFrame:
    """Add ``available_to_sell`` and ``total_quantity``, derived from the counter columns."""
    return with_columns(
        levels,
        available_to_sell="greatest(on_hand, 0)",
        total_quantity="on_hand + in_transit",
    )


def choose_sum_type(events: DataFrame) -> str:
    """Return a SQL type that can sum any subset of ``events`` without overflow, preferring the cheaper bigint."""
    (total_abs_quantity,) = events.selectExpr(
        "sum(abs(DOUBLE(quantity_delta)))"
    ).first()
    return "bigint" if (total_abs_quantity or 0) < 2**60 else running.WIDE_SUM_TYPE


def summarize_events(
    events: DataFrame,
    groups: OrderedGroups | None = None,
    sum_type: str = running.WIDE_SUM_TYPE,
    **metrics: str,
) -> DataFrame:
    """Aggregate ``events`` into one summary row per key.

    Each row has ``<counter>_net`` and ``<counter>_floor``, the first event's ``sku`` and ``location_id``,
    the last event's timestamp as ``last_updated``, the maximum timestamp as ``latest_ts``, the event
    count as ``events``, and the sum of each expression in ``metrics``.
    """
    groups = groups or OrderedGroups(events)
    metrics = {"events": "1L", **metrics}
    event_summaries = with_columns(
        groups.sliced(events),
        **{
            f"{counter}_net": _delta_expr(
                counter, f"CAST(quantity_delta AS {sum_type})"
            )
            for counter in COUNTERS
        },
        **per_counter("{counter}_floor", "0L"),
        last_updated="event_ts",
        latest_ts="event_ts",
        **metrics,
    )
    slice_summaries = merge_runs(
        event_summaries, groups.partition, groups.order, list(metrics)
    )
    return (
        merge_runs(slice_summaries, groups.keys, [groups.slice_column], list(metrics))
        if groups.is_sliced
        else slice_summaries
    )


def stock_levels(
    events: DataFrame,
    groups: OrderedGroups | None = None,
    sum_type: str = running.WIDE_SUM_TYPE,
    **metrics: str,
) -> DataFrame:
    """Compute each key's final stock level, starting from zero, and the sum of each expression in ``metrics``."""
    counter_exprs = per_counter(
        "{counter}", "BIGINT(greatest({counter}_floor, {counter}_net))"
    )
    levels = with_columns(
        summarize_events(events, groups, sum_type, **metrics),
        **counter_exprs,
        version="events",
    )
    return with_derived_quantities(levels).selectExpr(*LEVEL_SCHEMA, *metrics)


def advance_levels(opening_levels: DataFrame, summaries: DataFrame) -> DataFrame:
    """Return the new level of each key in a ``summarize_events`` result, starting from its opening level or zero."""
    stored = opening_levels.selectExpr(
        "record_key", f"{struct_of(LEVEL_BODY_SCHEMA)} AS stored"
    )
    levels = with_columns(
        summaries.join(stored, "record_key", "left"),
        sku="IF(stored IS NULL, sku, stored.sku)",
        location_id="IF(stored IS NULL, location_id, stored.location_id)",
        **per_counter(
            "{counter}",
            "BIGINT(greatest({counter}_floor, coalesce(stored.{counter}, 0) + {counter}_net))",
        ),
        version="coalesce(stored.version, 0) + events",
    )
    return with_derived_quantities(levels).selectExpr(*LEVEL_SCHEMA)


def ledger(
    events: DataFrame,
    groups: OrderedGroups | None = None,
    sum_type: str = running.WIDE_SUM_TYPE,
) -> DataFrame:
    """Annotate each event with its effect on its key's stock level. Spark prunes any unused columns.

    For each counter, adds the delta ``d_<counter>``, the prior value ``<counter>_before``, the new
    value ``<counter>``, and ``<counter>_shortfall``, the amount added by clamping at 0.
    ``posted_ts`` is when the level took effect. It is the key's running maximum ingest time, so it never
    decreases. ``superseded_ts`` is when the next level took effect. ``level_sku`` and ``level_location_id``
    come from the key's first event, and ``version`` is its running event count.
    """
    with_running_values = (groups or OrderedGroups(events)).running(
        with_deltas(events),
        **{
            f"{counter}_before": running.level_before(f"d_{counter}", sum_type)
            for counter in COUNTERS
        },
        version=running.total("1L"),
        posted_ts=running.running_max("ingest_ts"),
        next_ingest_ts=running.next_value("ingest_ts"),
        level_sku=running.first("sku"),
        level_location_id=running.first("location_id"),
    )
    return with_columns(
        with_running_values,
        **per_counter("{counter}", "greatest({counter}_before + d_{counter}, 0)"),
        **per_counter(
            "{counter}_shortfall", "greatest(-({counter}_before + d_{counter}), 0)"
        ),
        superseded_ts="IF(next_ingest_ts < posted_ts, posted_ts, next_ingest_ts)",
    ).drop("next_ingest_ts")


def merge_runs(
    summaries: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    metrics: Sequence[str],
) -> DataFrame:
    """Merge consecutive summaries, in the ``summarize_events`` schema, into one row per partition.

    The merged floor is the maximum of each summary's floor plus the nets of all later summaries.
    """
    windows = running.windows(partition_by, order_by)
    # Use a window for the first and last values, because aggregating strings would prevent hash aggregation.
    cumulative = with_columns(
        summaries,
        **per_counter(
            "{counter}_so_far", f"sum({{counter}}_net) OVER {windows['through']}"
        ),
        sku=f"first(sku) OVER {windows['through']}",
        location_id=f"first(location_id) OVER {windows['through']}",
        last_updated=f"last(last_updated) OVER {windows['whole']}",
    )
    return cumulative.groupBy(*partition_by, "sku", "location_id", "last_updated").agg(
        *aliased_columns(
            **per_counter("{counter}_net", f"CAST(sum({{counter}}_net) AS {NET_TYPE})"),
            **per_counter(
                "{counter}_floor",
                "BIGINT(sum({counter}_net) - min({counter}_so_far - {counter}_floor))",
            ),
            latest_ts="max(latest_ts)",
            **{metric: f"sum({metric})" for metric in metrics},
        )
    )


def _delta_expr(counter: str, quantity: str = "quantity_delta") -> str:
    """Build the SQL expression for an event's unclamped change to ``counter``."""
    cases = [
        f"WHEN '{event_type}' THEN {factor} * {quantity if effect.signed else f'abs({quantity})'}"
        for event_type, effect in COUNTER_EFFECTS.items()
        if (factor := getattr(effect, counter))
    ]
    return f"CASE event_type {' '.join(cases)} ELSE 0 END"
