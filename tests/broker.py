"""A fake Kafka connector for tests that stores each topic as a JSON Lines file."""

import json
import sys
from datetime import datetime
from pathlib import Path

from pyspark import cloudpickle
from pyspark.sql import datasource

cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TopicFile:
    def __init__(self, folder, topic):
        self._path = Path(folder) / f"{topic}.jsonl"

    def produce(self, key, value, headers=()):
        with self._path.open("a") as file:
            file.write(json.dumps([key, value, dict(headers)]) + "\n")

    def messages(self):
        return [json.loads(line) for line in self._path.read_text().splitlines()]

    def records(self):
        return [
            (
                key and key.encode(),
                value and value.encode(),
                0,
                offset,
                datetime(2025, 3, 3),
            )
            for offset, (key, value, _) in enumerate(self.messages())
        ]


class FakeKafkaDataSource(datasource.DataSource):
    def schema(self):
        return "key binary, value binary, partition int, offset bigint, timestamp timestamp"

    def reader(self, schema):
        return _Reader(self.options["folder"], self.options["subscribe"])

    def simpleStreamReader(self, schema):
        return _StreamReader(self.options["folder"], self.options["subscribe"])

    def writer(self, schema, overwrite):
        return _Writer(self.options["folder"], self.options["topic"])


class _Reader(TopicFile, datasource.DataSourceReader):
    def read(self, partition):
        return iter(self.records())


class _StreamReader(TopicFile, datasource.SimpleDataSourceStreamReader):
    def initialOffset(self):
        return {"offset": 0}

    def read(self, start):
        records = self.records()
        return iter(records[start["offset"] :]), {"offset": len(records)}

    def readBetweenOffsets(self, start, end):
        return iter(self.records()[start["offset"] : end["offset"]])


class _Writer(TopicFile, datasource.DataSourceWriter):
    def write(self, iterator):
        for record in iterator:
            self.produce(
                record.key,
                record.value,
                ((name, value.decode()) for name, value in record.headers),
            )
        return datasource.WriterCommitMessage()
