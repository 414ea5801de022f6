"""Shared building blocks for composing jobs from Structured Streaming queries and running them."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfledger.functions.columns import aliased_columns
from shelfledger.session import cached, default_settings, is_local
from shelfledger.sources.backlog import deliver_backlog
from shelfledger.sources.folders import Folder, literal_path
from shelfledger.sources.stores import BatchLog
from shelfledger.sources.topics import Topic, is_topic
from shelfledger.streaming.checkpoints import CheckpointProgress

BatchWriter = Callable[[DataFrame, int], None]

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Upload only the batch's changes on commit instead of a snapshot of the state store.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Limit over-fetching when a processor exits a state scan early.
    "spark.sql.execution.arrow.transformWithStateInPySpark.maxStateRecordsPerBatch": "32",
}
# A batch is cached only while it is written, and compressing it takes about as long as computing it.
_CACHE_SETTINGS = {"spark.sql.inMemoryColumnarStorage.compressed": "false"}


@dataclass(frozen=True)
class Stage:
    """A streaming query that calls ``write`` with each micro-batch of ``rows`` and its batch ID.

    Spark replays the last batch after a failure, so ``write`` must be idempotent.
    """

    rows: DataFrame
    write: BatchWriter
    checkpoint_path: str
    output_mode: str = "update"

    @classmethod
    def with_totals(
        cls,
        rows: DataFrame,
        totals_df: DataFrame,
        write_batch: Callable[[DataFrame, DataFrame, int], None],
        checkpoint_path: str,
    ) -> "Stage":
        """Create a stage whose writer also receives the rows of ``totals_df`` updated by the batch.

        The writer sees running aggregates over all batches so far, while only the aggregates are kept in state.
        """
        combined_df = rows.selectExpr("struct(*) AS row").unionByName(
            totals_df.selectExpr("struct(*) AS total"), allowMissingColumns=True
        )

        def split_and_write(df: DataFrame, batch_id: int) -> None:
            write_batch(
                *(
                    df.filter(f"{side} IS NOT NULL").select(f"{side}.*")
                    for side in ("row", "total")
                ),
                batch_id,
            )

        return cls(combined_df, split_and_write, checkpoint_path)

    def start(self, **trigger: str | bool) -> StreamingQuery:
        """Start the query with the given trigger options, using the checkpoint path as the query name."""
        spark = self.rows.sparkSession
        settings = STATE_SETTINGS | _CACHE_SETTINGS
        if is_local(spark):
            settings["spark.sql.shuffle.partitions"] = (
                spark.sparkContext.defaultParallelism
            )
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._handle)
            .trigger(**trigger)
        )
        with default_settings(spark, settings):
            return writer.start(
                queryName=self.checkpoint_path, checkpointLocation=self.checkpoint_path
            )

    def _handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # Spark 4.1 fails to cache a batch that carries the sort order of an aggregation. Passing
        # each row through a generator drops the ordering and preserves the partitioning.
        with cached(batch_df.selectExpr("inline(array(struct(*)))")) as cached_df:
            # Force full evaluation: state is updated only for computed rows, and ``write`` may skip a replayed batch.
            cached_df.write.format("noop").mode("append").save()
            self.write(cached_df, batch_id)


def pin_state_settings(spark: SparkSession, state_path: str, **settings: int) -> None:
    """Persist the settings that a job's state depends on, and raise ValueError if they differ on restart."""
    folder = Folder(spark, state_path)
    if not folder.has("settings"):
        with folder.publishing("settings") as staging_dir:
            folder.write_json(f"{staging_dir}/values.json", settings)
    if (saved_settings := folder.read_json("settings/values.json")) != settings:
        raise ValueError(
            f"the state in {state_path} was built with {saved_settings}, not with {settings}"
        )


class StageRowCounts:
    """A stage's received and rejected row counts, stored per batch so that replays are not double-counted."""

    def __init__(
        self, spark: SparkSession, state_path: str, name: str = "tally"
    ) -> None:
        schema = {"input_table": "string", "received": "bigint", "rejected": "bigint"}
        self.log = BatchLog(spark, f"{state_path}/{name}", schema)

    def record(
        self,
        batch_id: int,
        rows: DataFrame,
        table: str,
        rejected: str,
        received: str = "true",
    ) -> None:
        """Record how many ``rows`` match each predicate, grouped by the input name expression ``table``."""
        counts = aliased_columns(
            received=f"count_if({received})", rejected=f"count_if({rejected})"
        )
        self.log.append(
            batch_id, rows.groupBy(*aliased_columns(input_table=table)).agg(*counts)
        )


class StreamJob(ABC):
    """Base class for a job with one or more ``stages``, each consuming the output of the previous one.

    Output folders detect replays by batch ID, and a job without a checkpoint starts at batch zero.
    Such a job rejects non-empty ``outputs``, where its batches would be skipped as replays.
    ``inputs`` maps each table streamed by the first stage to its address, in the query's source order.
    ``position`` is the ordering key for the input rows.
    """

    position = "seq"

    def __init__(
        self, *stages: Stage, inputs: Mapping[str, str], outputs: Iterable[str]
    ) -> None:
        self.stages = stages
        self.inputs = inputs
        self._tally = StageRowCounts(
            self.spark, stages[0].checkpoint_path.rpartition("/")[0]
        )
        if not Folder(self.spark, stages[0].checkpoint_path).names():
            for address in outputs:
                if not is_topic(address) and Folder(self.spark, address).names():
                    raise FileExistsError(
                        f"{address} is not empty, but the job has no saved progress that fits it"
                    )

    @property
    def spark(self) -> SparkSession:
        """The job's Spark session."""
        return self.stages[0].rows.sparkSession

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current main output from storage."""

    def counts(self) -> DataFrame:
        """Return partial ``received`` and ``rejected`` counts per ``input_table``, which sum to the job's totals."""
        return self._tally.log.read()

    def status(self) -> list[tuple[str, int, int, int]]:
        """Return ``(name, received, rejected, pending)`` for each input, whether or not the job is running."""
        checkpoint = CheckpointProgress(self.spark, self.stages[0].checkpoint_path)
        totals = (
            self.counts().groupBy("input_table").sum("received", "rejected").collect()
        )
        counts = dict.fromkeys(self.inputs, (0, 0)) | {
            name: (received or 0, rejected or 0) for name, received, rejected in totals
        }
        return [
            (name, received, rejected, self._waiting(name, received, checkpoint))
            for name, (received, rejected) in counts.items()
        ]

    def run_available(self) -> None:
        """Process all currently available input, then stop. Intended for scheduled runs."""
        for stage in self.stages:
            stage.start(availableNow=True).awaitTermination()

    def work_off(self, backlog_path: str, batch_size: int) -> None:
        """Move a backlog into the input folders and process it in order, about ``batch_size`` rows at a time.

        For a job with multiple inputs, the backlog must have a subfolder named after each input table.
        """
        if any(map(is_topic, self.inputs.values())):
            raise ValueError(
                "a backlog needs a job that reads folders; a topic takes maxOffsetsPerTrigger"
            )
        input_dirs = {
            name if len(self.inputs) > 1 else "": address
            for name, address in self.inputs.items()
        }
        for _ in deliver_backlog(
            self.spark, backlog_path, input_dirs, self.position, batch_size
        ):
            self.run_available()

    def run_forever(self, interval: str) -> None:
        """Poll for new input every ``interval``, such as '10 seconds', until a stage fails or is stopped."""
        self.spark.streams.resetTerminated()
        with self._running(interval):
            self.spark.streams.awaitAnyTermination()

    def run_through(self, input_feeder: Iterable[object]) -> None:
        """Process the input written by each iteration of ``input_feeder`` as a separate batch, then stop."""
        with self._running("0 seconds") as queries:
            for _ in input_feeder:
                queries[0].processAllAvailable()
            for query in queries:
                query.processAllAvailable()

    def _count(self, batch_id: int, rows: DataFrame, rejected: str) -> None:
        """Record a batch's row counts for a single-input job."""
        (table,) = self.inputs
        self._tally.record(batch_id, rows, f"'{table}'", rejected)

    def _waiting(self, name: str, received: int, checkpoint: CheckpointProgress) -> int:
        """Count pending rows from checkpointed offsets for a topic, or footers of unread Parquet files for a folder."""
        address = self.inputs[name]
        source_index = list(self.inputs).index(name)
        if is_topic(address):
            return (
                Topic(self.spark, address).read(checkpoint.offset(source_index)).count()
            )
        reader = self.spark.read.schema("seq bigint").option(
            "recursiveFileLookup", "true"
        )
        input_df = reader.parquet(address)
        if not checkpoint.is_current():
            # The checkpoint does not indicate whether ``received`` includes the rows of an uncommitted batch.
            return input_df.count() - received
        unread_files = set(input_df.inputFiles()) - checkpoint.files_read(source_index)
        return (
            reader.parquet(*map(literal_path, unread_files)).count()
            if unread_files
            else 0
        )

    @contextmanager
    def _running(self, interval: str) -> Iterator[list[StreamingQuery]]:
        with ExitStack() as stack:
            queries = []
            for stage in self.stages:
                queries.append(stage.start(processingTime=interval))
                stack.callback(queries[-1].stop)
            yield queries
