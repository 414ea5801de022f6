"""Shorthands for handing SQL expressions to the DataFrame API."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, from_json, get, lit, when
from pyspark.sql.types import ArrayType


def aliased_columns(**expressions: str) -> list[Column]:
    """Named columns for ``select`` or ``agg``."""
    return [expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def with_columns(frame: DataFrame, /, **expressions: str) -> DataFrame:
    """``frame`` with the given columns added or replaced."""
    return frame.withColumns({name: expr(sql) for name, sql in expressions.items()})


def struct_of(expressions: Iterable[str]) -> str:
    """The expressions as one struct, which compares field by field."""
    return f"struct({', '.join(expressions)})"


def sum_where(value: str, condition: str) -> str:
    """The sum of ``value`` over the rows of a group that meet ``condition``; 0 if none does."""
    return f"sum(IF({condition}, {value}, 0))"


def with_bucket_index(
    rows: DataFrame, name: str, value: str, ascending: Sequence
) -> DataFrame:
    """Add the column ``name``: how many of the ``ascending`` constants are at most ``value``; 0 if that is null.

    This is a binary search with one projection per level, which unlike a lambda becomes generated code.
    """
    searched = with_columns(rows, _sought=value, _rank="0")
    kind = ArrayType(searched.schema["_sought"].dataType)
    for level in reversed(range(len(ascending).bit_length())):
        pivots = from_json(
            lit(json.dumps(ascending[2**level - 1 :: 2 ** (level + 1)])), kind
        )
        goes_right = get(pivots, col("_rank")) <= col("_sought")
        searched = searched.withColumn(
            "_rank", 2 * col("_rank") + when(goes_right, 1).otherwise(0)
        )
    # The generator keeps the optimizer from substituting the levels into each other, which takes exponential time.
    return searched.selectExpr(*rows.columns, f"explode(array(_rank)) AS {name}")
