"""Helpers for building test inputs and checking results, plus a reference implementation of the stock fold."""

from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import to_ddl
from shelfledger.plans import sql
from shelfledger.sources.tables import ALL_TABLES, INVENTORY_EVENTS, Table

Record = dict[str, Any]

START = datetime(2025, 3, 3)

_TICKET_LINE_TYPE = pa.struct({"sku": pa.string(), "units": pa.int64()})
_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
    "struct<sku: string, units: bigint>": _TICKET_LINE_TYPE,
    "array<struct<sku: string, units: bigint>>": pa.list_(_TICKET_LINE_TYPE),
}


def timestamp_at(**offset: float) -> datetime:
    """Return ``START`` (a Monday at midnight) plus ``offset``."""
    return START + timedelta(**offset)


def make_event(
    seq: int,
    event_type: str | None = "RECEIPT",
    quantity: int | None = 1,
    **overrides: Any,
) -> Record:
    """Build an event log row from valid defaults, applying ``overrides`` without validation."""
    row = {
        "seq": seq,
        "log_partition": 0,
        "event_id": f"e{seq}",
        "event_type": event_type,
        "quantity_delta": quantity,
    }
    row |= {
        "sku": "A",
        "location_id": "L",
        "source_system": "WMS",
        "ingest_ts": timestamp_at(minutes=seq),
    } | overrides
    return {
        "record_key": f"{row['sku']}:{row['location_id']}",
        "event_ts": row["ingest_ts"],
    } | row


def make_df(
    spark: SparkSession, records: Iterable[Record], table: Table = INVENTORY_EVENTS
) -> DataFrame:
    """Create a DataFrame from the records using the table's schema."""
    return spark.createDataFrame(_to_arrow_table(records, table), to_ddl(table.schema))


def write(
    path: Path | str, records: Iterable[Record], table: Table = INVENTORY_EVENTS
) -> str:
    """Write the records to a single Parquet file and return its path."""
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_to_arrow_table(records, table), path)
    return str(path)


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return _sort_rows((df.selectExpr(*columns) if columns else df).collect())


def run_reference_sql(query_name: str, data_dir: str) -> duckdb.DuckDBPyRelation:
    """Run the reference SQL for ``query_name`` in DuckDB against the tables in ``data_dir``."""
    connection = duckdb.connect()
    for table in ALL_TABLES:
        if Path(table.path(data_dir)).exists():
            connection.read_parquet(table.path(data_dir)).create_view(table.name)
    return connection.sql(sql.build_statement(query_name))


def assert_matches_reference_sql(
    actual_df: DataFrame, query_name: str, data_dir: str
) -> None:
    """Assert that the DataFrame's columns and rows match the reference SQL result for ``query_name``."""
    expected = run_reference_sql(query_name, data_dir)
    assert actual_df.columns == expected.columns
    assert rows(actual_df) == [
        tuple(map(_approx_if_float, row)) for row in _sort_rows(expected.fetchall())
    ]


def compute_next_counters(
    counters: tuple[int, int, int], event_type: str, quantity: int
) -> tuple[int, int, int]:
    """Return on-hand, reserved and in-transit units after applying one event, each clamped at zero."""
    abs_quantity = abs(quantity)
    deltas_by_type: Mapping[str, tuple[int, int, int]] = {
        "RECEIPT": (quantity, 0, 0),
        "TRANSFER_IN": (quantity, 0, -quantity),
        "TRANSFER_OUT": (-abs_quantity, 0, 0),
        "ADJUSTMENT": (quantity, 0, 0),
        "SALE": (-abs_quantity, 0, 0),
        "RETURN": (quantity, 0, 0),
        "RESERVATION": (-abs_quantity, abs_quantity, 0),
        "RELEASE": (abs_quantity, -abs_quantity, 0),
        "FULFILLMENT": (0, -abs_quantity, 0),
    }
    return tuple(
        max(0, value + delta)
        for value, delta in zip(counters, deltas_by_type[event_type], strict=True)
    )


def _to_arrow_table(records: Iterable[Record], table: Table) -> pa.Table:
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in table.schema.items()}
    )
    return pa.Table.from_pylist(list(records), schema)


def _sort_rows(unsorted_rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, unsorted_rows),
        key=lambda row: [(value is not None, value) for value in row],
    )


def _approx_if_float(value: Any) -> Any:
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
