"""Predefined queries. Each takes a Spark session and a directory of input tables, and returns a DataFrame.

Queries that run a job write to new output directories under ``spark.checkpoint.dir``. To set the
output paths yourself, call the job in ``shelfledger.jobs`` or ``shelfledger.streaming`` directly.
"""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "stock",
    "events",
    "feeds",
    "timeline",
    "published",
    "health",
    "flows",
    "streams",
    "predictions",
)


def get_query_catalogue() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
    )
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
