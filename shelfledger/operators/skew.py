"""Skew detection and salted joins for groups that are too large for one task.

Group sizes are estimated by sampling, as in Spark's range partitioning. The estimate only affects
how the work is distributed. Every row is processed regardless of its accuracy.
"""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from shelfledger.functions.columns import with_columns

SALT_COLUMN = "_salt"

SLICE_ROWS_CONF_KEY = "spark.shelfledger.sliceRows"
"""Session config: a group with more rows than this is hot, and is split into slices of at most about this size."""

DEFAULT_SLICE_ROWS = 100_000

# These limits bound the query plan size and do not affect results. A group outside the largest
# MAX_HOT_GROUPS holds less than 1 / MAX_HOT_GROUPS of the rows and is not split.
MAX_HOT_GROUPS = 16_384
MAX_SLICES = 16_384

SAMPLE_ROWS_PER_SLICE = 32
# Approximate size of one event in Parquet.
_STORED_ROW_BYTES = 64


@dataclass(frozen=True)
class HotGroups:
    """The hot (skewed) groups of a table, as a mapping from key hash to estimated slice count."""

    keys: tuple[str, ...]
    slices_by_hash: dict[int, int]

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str]) -> "HotGroups":
        """Find the hot groups of ``rows``. Runs one job that shuffles only the sample."""
        slice_rows = get_slice_rows(rows)
        if fits_one_task(rows, slice_rows):
            return cls(tuple(keys), {})
        return cls.in_sample(
            size_sample(rows.selectExpr(*keys), slice_rows), keys, slice_rows
        )

    @classmethod
    def in_sample(
        cls, sample: DataFrame, keys: Sequence[str], slice_rows: int
    ) -> "HotGroups":
        """Find the hot groups in a sample returned by ``size_sample``."""
        samples_per_slice = min(SAMPLE_ROWS_PER_SLICE, slice_rows)
        group_sizes = (
            sample.groupBy(expr(group_hash(keys)))
            .count()
            .filter(f"count > {samples_per_slice}")
        )
        largest_groups = group_sizes.orderBy(desc("count")).take(MAX_HOT_GROUPS)
        return cls(
            tuple(keys),
            {
                key_hash: ceil(size / samples_per_slice)
                for key_hash, size in largest_groups
            },
        )

    def __bool__(self) -> bool:
        return bool(self.slices_by_hash)

    @property
    def membership(self) -> str:
        """SQL predicate matching rows in hot groups. A hash collision only causes an unnecessary split."""
        return self._is_among(self.slices_by_hash)

    def deal_out(
        self, rows: DataFrame, row_id: str, salt: str = SALT_COLUMN
    ) -> DataFrame:
        """Add a ``salt`` column to the skewed side of a join: hashed from ``row_id`` for hot groups, otherwise 0."""
        return with_columns(
            rows, **{salt: f"pmod(hash({row_id}), {self._salts})" if self else "0"}
        )

    def repeat(self, lookup: DataFrame, salt: str = SALT_COLUMN) -> DataFrame:
        """Replicate each row on the other side of a salted join once per ``salt`` value of its group."""
        return with_columns(
            lookup,
            **{salt: f"explode(sequence(0, {self._salts} - 1))" if self else "0"},
        )

    @property
    def _salts(self) -> str:
        """SQL expression for a group's salt count: its slice count, rounded up to a power of two."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, slice_count in self.slices_by_hash.items():
            hashes_by_salt_count[
                min(1 << (slice_count - 1).bit_length(), MAX_SLICES)
            ].append(key_hash)
        cases = (
            f"WHEN {self._is_among(hashes)} THEN {salt_count}"
            for salt_count, hashes in hashes_by_salt_count.items()
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"

    def _is_among(self, hashes: Iterable[int]) -> str:
        return f"{group_hash(self.keys)} IN ({', '.join(f'{key_hash}L' for key_hash in hashes)})"


def get_slice_rows(rows: DataFrame) -> int:
    """Return the slice size configured in the Spark session of ``rows``."""
    return int(rows.sparkSession.conf.get(SLICE_ROWS_CONF_KEY, str(DEFAULT_SLICE_ROWS)))


def fits_one_task(rows: DataFrame, slice_rows: int) -> bool:
    """Return whether the source files and cached data of ``rows`` together fit in roughly one slice.

    If so, no group needs splitting, and small micro-batches can skip the skew detection job.
    """
    leaf_nodes = rows._jdf.queryExecution().withCachedData().collectLeaves()
    stored_bytes = sum(
        int(leaf_nodes.apply(index).stats().sizeInBytes())
        for index in range(leaf_nodes.size())
    )
    return stored_bytes <= slice_rows * _STORED_ROW_BYTES


def size_sample(rows: DataFrame, slice_rows: int) -> DataFrame:
    """Sample about ``SAMPLE_ROWS_PER_SLICE`` rows per slice, enough to estimate group sizes."""
    return rows.sample(min(1.0, SAMPLE_ROWS_PER_SLICE / slice_rows), seed=0)


def skew_aware_left_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    row_id: str,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``rows`` to ``lookup``, which has one row per key, salting any skewed join keys.

    If ``rows`` is expensive to compute, pass a cheaper DataFrame with the same key distribution as ``sized_like``.
    """
    hot_groups = HotGroups.of(rows if sized_like is None else sized_like, keys)
    return (
        hot_groups.deal_out(rows, row_id)
        .join(hot_groups.repeat(lookup), [*keys, SALT_COLUMN], "left")
        .drop(SALT_COLUMN)
    )


def group_hash(keys: Sequence[str]) -> str:
    """Return a SQL expression that hashes a group key of any length to a fixed-size value."""
    return f"xxhash64({', '.join(keys)})"
