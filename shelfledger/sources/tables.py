"""Input table definitions with explicit schemas. Schemas are never inferred from the files."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import (
    CANONICAL_EVENT_SCHEMA,
    STORED_LEVEL_SCHEMA,
    Schema,
    to_ddl,
)

# By default Spark ignores files more than a week older than the newest file, which would skip backfills.
FOLDER_STREAM_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "3650000d"}


@dataclass(frozen=True)
class Table:
    """A Parquet table definition: its schema and its name within a data directory."""

    name: str
    schema: Schema

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read the Parquet file or directory at ``path`` using the table's schema."""
        return (
            spark.read.schema(to_ddl(self.schema))
            .parquet(path)
            .selectExpr(*self.schema)
        )

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the table from ``data_dir``."""
        return self.read(spark, self.path(data_dir))

    def stream(self, spark: SparkSession, path: str, **options: str) -> DataFrame:
        """Stream the files that arrive under ``path``, including its subdirectories."""
        return (
            spark.readStream.schema(to_ddl(self.schema))
            .options(**FOLDER_STREAM_OPTIONS, **options)
            .parquet(path)
        )


INVENTORY_EVENTS = Table(
    "inventory_events",
    {"seq": "bigint", "log_partition": "int", **CANONICAL_EVENT_SCHEMA},
)
EVENT_MESSAGES = Table(
    "event_messages",
    {
        "seq": "bigint",
        "log_partition": "int",
        "record_key": "string",
        "payload": "string",
        "ingest_ts": "timestamp",
    },
)
WAREHOUSE_FEED = Table(
    "warehouse_feed",
    {
        "movement_id": "bigint",
        "site_no": "bigint",
        "movement_code": "string",
        "item_code": "string",
        "packs": "bigint",
        "pack_size": "int",
        "moved_at": "string",
        "document_no": "string",
        "operator_id": "string",
        "note": "string",
        "received_ts": "timestamp",
    },
)
STORE_FEED = Table(
    "store_feed",
    {
        "ticket_id": "bigint",
        "site_no": "bigint",
        "ticket_kind": "string",
        "sold_ts": "timestamp",
        "basket_ref": "string",
        "cashier_id": "string",
        "ticket_lines": "array<struct<sku: string, units: bigint>>",
        "received_ts": "timestamp",
    },
)
ECOMMERCE_FEED = Table(
    "ecommerce_feed",
    {
        "delivery_id": "bigint",
        "notice_id": "string",
        "order_ref": "string",
        "order_status": "string",
        "item": "struct<sku: string, units: bigint>",
        "occurred_at": "string",
        "customer_ref": "string",
        "received_ts": "timestamp",
    },
)
STOCK_SNAPSHOT = Table("stock_snapshot", STORED_LEVEL_SCHEMA)
STOCK_LEVEL_LOG = Table(
    "stock_level_log",
    {
        "seq": "bigint",
        "record_key": "string",
        "payload": "string",
        "published_ts": "timestamp",
    },
)
STOCK_LOOKUPS = Table(
    "stock_lookups",
    {
        "lookup_id": "bigint",
        "sku": "string",
        "location_id": "string",
        "wanted_qty": "bigint",
        "requested_ts": "timestamp",
    },
)
STOCK_COUNTS = Table(
    "stock_counts",
    {
        "count_id": "bigint",
        "sku": "string",
        "location_id": "string",
        "counted_qty": "bigint",
        "counted_ts": "timestamp",
        "counter_id": "string",
    },
)
LOCATIONS = Table(
    "locations",
    {
        "location_id": "string",
        "site_no": "bigint",
        "channel": "string",
        "region": "string",
    },
)

FEEDS = (WAREHOUSE_FEED, STORE_FEED, ECOMMERCE_FEED)
ALL_TABLES = (
    INVENTORY_EVENTS,
    EVENT_MESSAGES,
    *FEEDS,
    STOCK_SNAPSHOT,
    STOCK_LEVEL_LOG,
    STOCK_LOOKUPS,
    STOCK_COUNTS,
    LOCATIONS,
)
