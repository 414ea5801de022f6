"""Tests for Kafka sources and sinks. No broker is required; hostnames and messages are synthetic."""

from shelfledger.domain import DEAD_LETTER_SCHEMA
from shelfledger.sources import topics
from shelfledger.sources.stores import BatchLog
from shelfledger.sources.topics import from_kafka_records, create_message_sink
from tests.support import START, rows


def test_sink_uri_resolves_to_kafka_topic_or_batch_log(spark, tmp_path):
    servers = "one.invalid:9092,two.invalid:9092"
    topic = create_message_sink(
        spark, f"kafka://{servers}/levels?kafka.acks=all", DEAD_LETTER_SCHEMA
    )

    assert (topic.name, topic.options) == (
        "levels",
        {"kafka.bootstrap.servers": servers, "kafka.acks": "all"},
    )
    assert isinstance(
        create_message_sink(spark, str(tmp_path), DEAD_LETTER_SCHEMA), BatchLog
    )


def test_from_kafka_records_preserves_order_within_partition(spark):
    records_df = spark.createDataFrame(
        [
            ("ü".encode(), b"{}", 11, 7, START),
            (b"k", None, 0, 7, START),
            (None, b"", 11, 8, START),
        ],
        "key binary, value binary, partition int, offset bigint, timestamp timestamp",
    )
    messages = rows(from_kafka_records(records_df))

    assert [row[1:] for row in messages] == [
        (0, "k", None, START),
        (11, "ü", "{}", START),
        (11, None, "", START),
    ]
    assert len({row[0] for row in messages}) == 3
