"""Skew-aware window functions over ordered groups of any size.

A window partitioned by key sends all rows of a key to one task, and adaptive query execution cannot
split it. This module range-partitions hot groups into slices instead. Windows run within each slice,
and their results are combined with a carry computed from a table with one summary row per slice.
Other groups are not split, so without hot groups the plan is a plain window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from shelfledger.functions.columns import (
    with_columns,
    aliased_columns,
    struct_of,
    with_bucket_index,
)
from shelfledger.operators import skew
from shelfledger.session import cached, checkpoint_dataframe

WIDE_SUM_TYPE = "decimal(19,0)"

# Slices are hash-partitioned across tasks. Over-partitioning by this factor reduces skew from collisions.
_FINENESS = 4

_id_counter = count()


@dataclass(frozen=True)
class RunningMeasure:
    """SQL templates for computing one running value over a sliced group.

    ``local`` is the window expression within a slice and may reference the ``prefix`` window expression.
    ``summary`` aggregates a slice, ``carry`` is a window expression over a group's summaries, and
    ``combine`` merges the local value with the carry, which is null for unsliced groups.
    """

    value: str
    local: str
    summary: str
    carry: str
    combine: str
    prefix: str | None = None


def total(value: str) -> RunningMeasure:
    """Return a measure for the running sum through the current row. ``value`` must not be null."""
    return RunningMeasure(
        value,
        local="sum({value}) OVER {through}",
        summary="sum({value})",
        carry="sum({summary}) OVER {before}",
        combine="{local} + coalesce({carry}, 0)",
    )


def group_total(value: str) -> RunningMeasure:
    """Return a measure for the sum of ``value`` over the entire group."""
    return RunningMeasure(
        value,
        local="sum({value}) OVER {whole}",
        summary="sum({value})",
        carry="sum({summary}) OVER {whole}",
        combine="coalesce({carry}, {local})",
    )


def running_max(value: str) -> RunningMeasure:
    """Return a measure for the maximum ``value`` through the current row, ignoring nulls."""
    return RunningMeasure(
        value,
        local="max({value}) OVER {through}",
        summary="max({value})",
        carry="max({summary}) OVER {before}",
        combine="greatest({local}, {carry})",
    )


def first(value: str) -> RunningMeasure:
    """Return a measure for the group's first ``value``, which must not be null."""
    return RunningMeasure(
        value,
        local="first({value}) OVER {through}",
        summary="min_by({value}, {position})",
        carry="first({summary}) OVER {through}",
        combine="coalesce({carry}, {local})",
    )


def previous_non_null(value: str) -> RunningMeasure:
    """Return a measure for the last non-null ``value`` before the current row."""
    return RunningMeasure(
        value,
        local="last({value}, true) OVER {before}",
        summary="max_by({value}, {position}) FILTER (WHERE {value} IS NOT NULL)",
        carry="last({summary}, true) OVER {before}",
        combine="coalesce({local}, {carry})",
    )


def next_value(value: str) -> RunningMeasure:
    """Return a measure for the next row's value, or null for the group's last row. ``value`` must not be null."""
    return RunningMeasure(
        value,
        local="lead({value}) OVER {ordered}",
        summary="min_by({value}, {position})",
        carry="lead({summary}) OVER {ordered}",
        combine="coalesce({local}, {carry})",
    )


def level_before(delta: str, sum_type: str = WIDE_SUM_TYPE) -> RunningMeasure:
    """Return a measure for the running sum of ``delta`` before the current row, clamped at 0 after each step.

    This counter starts at 0 and equals the unclamped running sum minus that sum's running minimum.
    A slice maps an opening level x to ``max(floor, x + net)``, and slices compose by the same rule.
    ``sum_type`` defaults to decimal, because intermediate sums can overflow 64 bits even when the counter does not.
    """
    return RunningMeasure(
        f"CAST({delta} AS {sum_type})",
        prefix="sum({value}) OVER {through} - {value}",
        local="BIGINT({prefix} - min({prefix}) OVER {through})",
        summary="struct(sum({value}) AS net, sum({value}) - min({prefix} + {value}) AS floor)",
        carry=(
            "sum({summary}.net) OVER {before}"
            " + greatest(0, max({summary}.floor - sum({summary}.net) OVER {through}) OVER {before})"
        ),
        combine="BIGINT(greatest({local}, {carry} + {prefix}))",
    )


def windows(partition_by: Sequence[str], order_by: Sequence[str]) -> dict[str, str]:
    """Build SQL window specs, keyed by their placeholder names in the measure templates."""
    base_spec = f"PARTITION BY {', '.join(partition_by)} ORDER BY {', '.join(order_by)}"
    frame_prefix = f"{base_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND"
    return {
        "ordered": f"({base_spec})",
        "before": f"({frame_prefix} 1 PRECEDING)",
        "through": f"({frame_prefix} CURRENT ROW)",
        "whole": f"({frame_prefix} UNBOUNDED FOLLOWING)",
    }


class OrderedGroups:
    """Rows grouped by ``keys`` and sorted by ``order``, with hot groups split into slices.

    Keys must not be null. ``order`` lists non-null integer or string expressions that together are unique
    within a group. The constructor samples ``rows`` to choose slice boundaries. The instance can be reused
    on any DataFrame with the same key and order columns: boundaries affect load balance, never results.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str] = ("record_key",),
        order: Sequence[str] = ("seq",),
        slice_rows: int | None = None,
    ) -> None:
        slice_rows = slice_rows or skew.get_slice_rows(rows)
        self.keys = tuple(keys)
        self.order = tuple(order)
        # Use a unique name to avoid colliding with another grouping's slice column.
        self.slice_column = f"_slice_{next(_id_counter)}"
        self._position = order[0] if len(order) == 1 else struct_of(order)
        self._place = struct_of(
            f"{expr} AS part{index}"
            for index, expr in enumerate([skew.group_hash(keys), *order])
        )
        self._hot = skew.HotGroups(self.keys, {})
        if not skew.fits_one_task(rows, slice_rows):
            sort_keys = rows.selectExpr(*keys, f"{self._place} AS place")
            with cached(skew.size_sample(sort_keys, slice_rows)) as sample:
                self._hot = skew.HotGroups.in_sample(sample, keys, slice_rows)
                if self._hot:
                    self._cuts = self._place_cuts(sample)

    @property
    def is_sliced(self) -> bool:
        """Whether any group is split into slices."""
        return bool(self._hot)

    @property
    def partition(self) -> tuple[str, ...]:
        """The columns that divide the output of ``sliced`` into partitions small enough for one task."""
        return (*self.keys, self.slice_column) if self.is_sliced else self.keys

    def sliced(self, rows: DataFrame) -> DataFrame:
        """Add the slice column to ``rows`` if needed. Within a hot group, slice indices follow the sort order.

        ``running`` preserves an existing slice column, so later steps on pre-sliced rows need no extra shuffle.
        """
        if not self.is_sliced or self.slice_column in rows.columns:
            return rows
        return with_bucket_index(
            rows,
            self.slice_column,
            f"IF({self._hot.membership}, {self._place}, NULL)",
            self._cuts,
        )

    def running(self, rows: DataFrame, /, **measures: RunningMeasure) -> DataFrame:
        """Add one column per measure to ``rows``."""

        def render_stage(stage: str, window_specs: dict[str, str]) -> dict[str, str]:
            return {
                _helper_column_name(name, stage): template.format(
                    value=measure.value,
                    position=self._position,
                    **window_specs,
                    **{
                        dependency: _helper_column_name(name, dependency)
                        for dependency in ("prefix", "local", "summary", "carry")
                    },
                )
                for name, measure in measures.items()
                if (template := getattr(measure, stage))
            }

        def select_output(df: DataFrame, stage: str) -> DataFrame:
            return df.selectExpr(
                *rows.columns,
                *(f"{_helper_column_name(name, stage)} AS {name}" for name in measures),
            )

        local_windows = windows(self.partition, self.order)
        with_prefix = with_columns(
            self.sliced(rows), **render_stage("prefix", local_windows)
        )
        local_results = with_columns(
            with_prefix, **render_stage("local", local_windows)
        )
        if not self.is_sliced:
            return select_output(local_results, "local")

        summaries = (
            with_prefix.filter(self._hot.membership)
            .groupBy(*self.partition)
            .agg(*aliased_columns(**render_stage("summary", {})))
        )
        carry_windows = windows(self.keys, [self.slice_column])
        carries = summaries.select(
            *self.partition, *aliased_columns(**render_stage("carry", carry_windows))
        )
        # Checkpoint the small carry table so the query plan does not double with each chained call.
        joined = local_results.join(
            checkpoint_dataframe(carries), list(self.partition), "left"
        )
        return select_output(
            with_columns(joined, **render_stage("combine", {})), "combine"
        )

    def _place_cuts(self, sample: DataFrame) -> list[dict]:
        """Choose evenly spaced boundaries from the sorted hot rows, so each group is sliced in proportion to its size."""
        target_slices = _FINENESS * sum(self._hot.slices_by_hash.values())
        num_slices = min(target_slices, skew.MAX_SLICES)
        sort_keys = sample.filter(self._hot.membership).select("place.*")
        candidates = sorted(
            sort_keys.sample(num_slices / target_slices, seed=1).collect()
        )
        stride = max(1, len(candidates) // num_slices)
        return [candidate.asDict() for candidate in candidates[stride::stride]]


def _helper_column_name(measure_name: str, stage: str) -> str:
    return f"_{measure_name}_{stage}"
