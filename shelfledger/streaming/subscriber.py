"""A consumer of the published stock levels."""

from pyspark.sql import DataFrame, SparkSession

from shelfledger.functions.columns import with_columns, aliased_columns
from shelfledger.operators import level_log
from shelfledger.operators.codec import decode_levels
from shelfledger.session import run_concurrently
from shelfledger.sources.stores import BatchLog, KeyedTable
from shelfledger.sources.tables import STOCK_LEVEL_LOG
from shelfledger.sources.topics import read_level_stream
from shelfledger.streaming import processors
from shelfledger.streaming.relay import InterStageLog
from shelfledger.streaming.runner import Stage, StreamJob

_SERVING_VERSION_SCHEMA = {"version": "bigint", "seq": "bigint"}


class LevelSubscriber(StreamJob):
    """Upsert stock levels published to a topic or folder into a serving table.

    Only a higher version replaces a row, so duplicate and stale messages are ignored. A tombstone
    deletes both the key and its version, and malformed messages are quarantined. Versions are
    tracked in the state store, so a batch writes its changes without reading the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        serving_path: str,
        quarantine_path: str,
        state_path: str,
    ) -> None:
        self._serving = KeyedTable(
            spark, serving_path, level_log.SERVED_LEVEL_SCHEMA, ["record_key"]
        )
        self.quarantine = BatchLog(spark, quarantine_path, STOCK_LEVEL_LOG.schema)
        decoded_df = decode_levels(read_level_stream(spark, source))
        pruned_df = with_columns(
            decoded_df, payload="IF(status = 'unreadable', payload, NULL)"
        )
        self._offers = InterStageLog(
            spark,
            f"{state_path}/offers",
            {**level_log.SERVED_LEVEL_SCHEMA, "deletes": "boolean"},
        )
        candidates_df = self._offers.stream().select(
            "record_key", "run", "deletes", *_SERVING_VERSION_SCHEMA
        )
        versions_df = processors.advance(
            candidates_df, processors.next_served, _SERVING_VERSION_SCHEMA
        )
        super().__init__(
            Stage(pruned_df, self._take, f"{state_path}/subscription"),
            Stage(
                versions_df, self._offers.tidying(self._serve), f"{state_path}/versions"
            ),
            inputs={STOCK_LEVEL_LOG.name: source},
            outputs=[serving_path, quarantine_path],
        )

    def result(self) -> DataFrame:
        """Read the serving table. ``seq`` identifies each row's source message."""
        return self._serving.read()

    def _take(self, decoded_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            self.spark,
            lambda: self._offers.send(
                batch_id, level_log.compact_level_messages(decoded_df)
            ),
            lambda: self.quarantine.append(
                batch_id, decoded_df.filter("status = 'unreadable'")
            ),
            lambda: self._count(batch_id, decoded_df, rejected="status = 'unreadable'"),
        )

    def _serve(self, versions_df: DataFrame, batch_id: int) -> None:
        changed_df = versions_df.filter("seq IS DISTINCT FROM seq_before")
        latest_df = changed_df.groupBy("record_key").agg(
            *aliased_columns(seq="max_by(seq, run)")
        )
        updates_df = latest_df.join(
            self._offers.read(InterStageLog.runs_in(versions_df)),
            ["record_key", "seq"],
            "left",
        )
        self._serving.merge(batch_id, updates_df, delete_where="seq IS NULL")
