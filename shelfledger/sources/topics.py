"""Sources and sinks for keyed messages, backed by a Kafka topic or a directory.

An address of the form ``kafka://host:port,host:port/topic`` identifies a topic and requires Spark's Kafka
connector on the classpath. A query string, such as ``?maxOffsetsPerTrigger=1000000``, is passed
to the connector as options. Any other address is a directory of Parquet files.
"""

from collections.abc import Sequence
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from shelfledger.domain import Schema, to_ddl
from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.sources.stores import BatchLog
from shelfledger.sources.tables import EVENT_MESSAGES, STOCK_LEVEL_LOG, Table

CONNECTOR = "kafka"
POSITIONS_PER_BATCH = 1 << 36
LOG_PARTITIONS = 12

_MAX_PARTITIONS = 65_536


class Topic:
    """A Kafka topic used as a source or sink. Records are read with the ``EVENT_MESSAGES`` schema."""

    def __init__(self, spark: SparkSession, address: str) -> None:
        url = urlsplit(address)
        self.name = url.path.lstrip("/")
        self.options = {
            "kafka.bootstrap.servers": url.netloc,
            **dict(parse_qsl(url.query)),
        }
        self._spark = spark

    def read(self, offsets: str | None = None) -> DataFrame:
        """Batch-read the topic, optionally starting from a stream's checkpointed ``offsets``."""
        options = {"subscribe": self.name, **self.options} | (
            {"startingOffsets": offsets} if offsets else {}
        )
        return from_kafka_records(
            self._spark.read.format(CONNECTOR).options(**options).load()
        )

    def stream(self) -> DataFrame:
        """Stream the topic from the earliest offsets, unless overridden by the options or a checkpoint."""
        options = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            **self.options,
        }
        return from_kafka_records(
            self._spark.readStream.format(CONNECTOR).options(**options).load()
        )

    def append(self, batch_id: int, messages: DataFrame) -> None:
        """Write a batch with at-least-once delivery. Consumers can detect retries from the ``batch`` header."""
        # Kafka preserves per-key ordering only if a single task writes all of a key's messages.
        sorted_messages = messages.repartition("record_key").sortWithinPartitions("seq")
        writer = (
            to_kafka_records(sorted_messages, batch_id)
            .write.format(CONNECTOR)
            .mode("append")
        )
        writer.options(topic=self.name, **self.options).save()


def is_topic(address: str) -> bool:
    """Return whether ``address`` is a Kafka topic rather than a directory."""
    return str(address).startswith("kafka://")


def read_message_stream(spark: SparkSession, address: str) -> DataFrame:
    """Stream event messages from ``address``."""
    return (
        Topic(spark, address).stream()
        if is_topic(address)
        else EVENT_MESSAGES.stream(spark, address)
    )


def read_feed_stream(spark: SparkSession, feed: Table, address: str) -> DataFrame:
    """Stream a raw feed from ``address``. Kafka payloads are parsed as JSON using the feed's schema."""
    if not is_topic(address):
        return feed.stream(spark, address)
    parsed = (
        Topic(spark, address)
        .stream()
        .selectExpr(f"from_json(payload, '{to_ddl(feed.schema)}') AS row", "ingest_ts")
    )
    flattened = with_columns(
        parsed.select("row.*", "ingest_ts"),
        received_ts="coalesce(received_ts, ingest_ts)",
    )
    return flattened.select(*feed.schema)


def read_level_messages(spark: SparkSession, address: str) -> DataFrame:
    """Batch-read the stock level messages published to ``address``."""
    return (
        _to_stock_level_log(Topic(spark, address).read())
        if is_topic(address)
        else STOCK_LEVEL_LOG.read(spark, address)
    )


def read_level_stream(spark: SparkSession, address: str) -> DataFrame:
    """Stream the stock level messages published to ``address``."""
    if is_topic(address):
        return _to_stock_level_log(Topic(spark, address).stream())
    return STOCK_LEVEL_LOG.stream(spark, address)


def create_message_sink(
    spark: SparkSession, address: str, schema: Schema
) -> Topic | BatchLog:
    """Create a sink for appending batches of messages with a ``record_key`` and a ``payload``."""
    return (
        Topic(spark, address) if is_topic(address) else BatchLog(spark, address, schema)
    )


def with_sequence_numbers(messages: DataFrame, batch_id_expr: str) -> DataFrame:
    """Add a unique ``seq`` column that increases by batch ID, then partition, then row position."""
    num_partitions = int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offset_in_partition = f"monotonically_increasing_id() % {1 << 33}"
    offset_in_batch = f"spark_partition_id() * {POSITIONS_PER_BATCH // num_partitions}L + {offset_in_partition}"
    return with_columns(
        messages.coalesce(num_partitions),
        seq=f"({batch_id_expr} + 1) * {POSITIONS_PER_BATCH} + {offset_in_batch}",
    )


def to_log_batch(
    messages: DataFrame, batch_id: int, order_by: Sequence[str]
) -> DataFrame:
    """Convert encoded events to event messages with ``seq`` following ``order_by``. Hot keys are sorted in parallel."""
    sequenced = with_sequence_numbers(messages.orderBy(*order_by), f"{batch_id}L")
    return with_columns(
        sequenced, log_partition=f"pmod(hash(record_key), {LOG_PARTITIONS})"
    ).select(*EVENT_MESSAGES.schema)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to event messages. ``seq`` is unique and preserves offset order within each partition."""
    return records.select(
        *aliased_columns(
            seq=f"offset * {_MAX_PARTITIONS} + partition",
            log_partition="partition",
            record_key="CAST(key AS STRING)",
            payload="CAST(value AS STRING)",
            ingest_ts="timestamp",
        )
    )


def to_kafka_records(messages: DataFrame, batch_id: int) -> DataFrame:
    """Convert messages to Kafka records. Extra columns, such as a reject reason, become headers."""
    header_exprs = {"batch": batch_id} | {
        name: name for name in messages.columns if name not in ("record_key", "payload")
    }
    headers = (
        f"struct('{name}' AS key, binary(string({value})) AS value)"
        for name, value in header_exprs.items()
    )
    timestamp_col = {
        "timestamp": name
        for name in messages.columns
        if name in ("ingest_ts", "published_ts")
    }
    return messages.select(
        *aliased_columns(
            key="record_key",
            value="payload",
            headers=f"array({', '.join(headers)})",
            **timestamp_col,
        )
    )


def _to_stock_level_log(messages: DataFrame) -> DataFrame:
    return messages.withColumnRenamed("ingest_ts", "published_ts").selectExpr(
        *STOCK_LEVEL_LOG.schema
    )
