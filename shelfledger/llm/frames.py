"""DataFrame utilities shared by several operators."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import Column, broadcast, coalesce, col, lit, pmod, xxhash64

from shelfledger.session import make_scratch_path

BROADCAST_IDS = 500_000


@dataclass(frozen=True)
class Stored:
    """An intermediate result materialized to shared storage to truncate lineage and survive executor loss."""

    rows: DataFrame
    count: int

    @classmethod
    def of(cls, df: DataFrame, label: str) -> "Stored":
        """Materialize ``df`` as Parquet, counting its rows in the same pass."""
        spark = df.sparkSession
        observation = Observation()
        path = make_scratch_path(spark, label)
        df.observe(observation, F.count("*").alias("count")).write.parquet(path)
        return cls(spark.read.schema(df.schema).parquet(path), observation.get["count"])

    @property
    def for_lookup(self) -> DataFrame:
        """The rows as a join input, broadcast up to ``BROADCAST_IDS`` rows. Assumes narrow rows of a few ids each."""
        return broadcast(self.rows) if self.count <= BROADCAST_IDS else self.rows


def sample_training_rows(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Return a deterministic training sample of at most ``rows`` rows, selected by hashing ``key``.

    Filtering before the limit leaves about twice the sample size in total, rather than a full sample per partition.
    """
    key_hash = pmod(xxhash64(key), lit(1 << 40))
    return (
        df.filter(key_hash < 2 * rows * (1 << 40) // max(df.count(), 1))
        .orderBy(key_hash, *df.columns)
        .limit(rows)
    )


def with_prefix_sums(
    df: DataFrame, position: str, block_size: int, **exprs: str
) -> DataFrame:
    """Add a column with the exclusive prefix sum of each named expression in ``exprs``, ordered by ``position``.

    Positions must be distinct integers. Blocks of ``block_size`` positions are summed in parallel, so only one total
    per block passes through the single-partition window. ``df`` is read twice.
    """

    def sum_preceding(expr: str, window) -> Column:
        return coalesce(
            F.sum(F.expr(expr)).over(window.rowsBetween(Window.unboundedPreceding, -1)),
            lit(0),
        )

    rows = df.withColumn("_block", F.expr(f"{position} DIV {block_size}"))
    totals = rows.groupBy("_block").agg(
        *(F.sum(F.expr(expr)).alias(name) for name, expr in exprs.items())
    )
    offsets = totals.select(
        "_block",
        *(
            sum_preceding(name, Window.orderBy("_block")).alias(f"_{name}")
            for name in exprs
        ),
    )
    block_window = Window.partitionBy("_block").orderBy(position)
    prefix_sums = [
        (col(f"_{name}") + sum_preceding(expr, block_window)).alias(name)
        for name, expr in exprs.items()
    ]
    return rows.join(offsets, "_block").select(*df.columns, *prefix_sums)
