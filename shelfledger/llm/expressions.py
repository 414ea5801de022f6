"""Building blocks for operators that are written in built-in functions alone."""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    call_function,
    explode,
    lit,
    log2,
    sequence,
    size,
    struct,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often and in whatever loop ``body`` uses it."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def record(**fields: Column) -> Column:
    """A struct with these fields."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def array_indices(values: Column) -> Column:
    """The indices of an array, from 0."""
    return transform(values, lambda _, index: index)


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each element combined with all before it, for an associative ``combine``.

    The reach doubles in each pass. Appending to an array element by element would take quadratic time.
    """

    def widen(partial: Column, level: Column) -> Column:
        reach = call_function("shiftleft", lit(1), level)
        return transform(
            partial,
            lambda x, at: when(at >= reach, combine(partial[at - reach], x)).otherwise(
                x
            ),
        )

    def levels(array: Column) -> Column:
        return sequence(lit(0), log2(size(array) + 1).cast("int"))

    return let(values, lambda array: aggregate(levels(array), array, widen))


def with_temp_column(frame: DataFrame, value: Column) -> tuple[DataFrame, str]:
    """``frame`` with ``value`` under a name that clashes with no column, and that name.

    The generator keeps the optimizer from copying the expression into later filters and projections.
    """
    name = f"_{uuid.uuid4().hex}"
    return frame.select("*", explode(F.array(value)).alias(name)), name
