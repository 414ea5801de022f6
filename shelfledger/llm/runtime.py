"""Helpers for running the package's Python code on executors, in Arrow batches of bounded size."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from pathlib import Path
from threading import Lock
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfledger.session import make_scratch_path

Columns = dict[str, object]

_SHIPPED_TO: WeakSet = WeakSet()
_SHIP_LOCK = Lock()


def ship_library(spark: SparkSession) -> None:
    """Make the package importable on all current and future executors via a zip in the shared scratch directory."""
    sc = spark.sparkContext
    with _SHIP_LOCK:
        if sc in _SHIPPED_TO:
            return
        package_dir = Path(__file__).resolve().parents[1]
        # If the package was imported from an archive, --py-files has already distributed it.
        if package_dir.is_dir():
            zip_buffer = io.BytesIO()
            with zipfile.ZipFile(zip_buffer, "w") as archive:
                for module in package_dir.rglob("*.py"):
                    archive.writestr(
                        module.relative_to(package_dir.parent).as_posix(),
                        module.read_bytes(),
                    )
            path = f"{make_scratch_path(spark, package_dir.name)}.zip"
            sc.addPyFile(write_file(spark, path, zip_buffer.getvalue()))
        _SHIPPED_TO.add(sc)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return ``path`` as Spark resolves it: absolute and including the scheme."""
    hadoop_path, fs = _get_path_and_filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def write_file(spark: SparkSession, path: str, content: bytes) -> str:
    """Write a small file and return its qualified path. Fails if the file already exists."""
    hadoop_path, fs = _get_path_and_filesystem(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()
    return qualify_path(spark, path)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield dicts of columns that match ``schema``."""
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    by: str = "text",
    size: int = 1 << 21,
) -> DataFrame:
    """Apply ``func`` to batches that hold about ``size`` bytes or elements of the column ``by``."""
    return map_partitions(
        df, lambda batches: map(func, split_batches_by_size(batches, by, size)), schema
    )


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], by: str, size: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices that exceed ``size`` bytes or elements of the column ``by`` by at most one row."""
    for batch in batches:
        column = batch[by]
        length_func = (
            pc.list_value_length
            if pa.types.is_nested(column.type)
            else pc.binary_length
        )
        lengths = length_func(column).fill_null(0).to_numpy()
        row_offsets = np.cumsum(lengths, dtype=np.int64) - lengths
        slice_starts = np.flatnonzero(np.diff(row_offsets // size, prepend=-1)).tolist()
        for start, end in zip(slice_starts, [*slice_starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def _get_path_and_filesystem(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path, hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
