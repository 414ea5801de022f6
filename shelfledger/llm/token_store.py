"""Binary storage for token ids, with each document compressed independently using a shared dictionary.

A store is a directory that contains:

``dictionary.zstd``
    The Zstandard dictionary, trained on serialized id arrays. Short documents compress poorly without it.
``shards/*.tok``
    A header (magic, bytes per id, SHA-256 of the dictionary), a Zstandard frame of little-endian ids for each
    document in ascending ``doc_id``, an index entry for each document, and a footer that locates the index.
``manifest``
    A Parquet table of the shards. Spark commits it last and only for successful task attempts, and every attempt
    uses unique shard names, so orphaned files from a lost executor are never read.

Tasks access the directory through ``pyarrow.fs``, which supports shared disks, HDFS, S3, GCS and Azure.
"""

import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.fs
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length

from shelfledger.llm.frames import sample_training_rows, with_prefix_sums
from shelfledger.llm.ragged import Ragged, lengths_to_offsets
from shelfledger.llm.runtime import (
    Columns,
    split_batches_by_size,
    map_batches,
    map_partitions,
    qualify_path,
    write_file,
)
from shelfledger.llm.tables import select_texts
from shelfledger.llm.tokenizing import BATCH_BYTES, encoder_for
from shelfledger.sources.folders import Folder

_MAGIC = b"TOKSHRD1"
_HEADER = struct.Struct("<8sB32s")
_FOOTER = struct.Struct("<QQ8s")
_INDEX_ENTRY_DTYPE = np.dtype(
    [
        ("has_id", "?"),
        ("doc_id", "<i8"),
        ("offset", "<i8"),
        ("size", "<u4"),
        ("n_tokens", "<u4"),
    ]
)
_MANIFEST_SCHEMA = (
    "place bigint, shard string, first_doc_id bigint, last_doc_id bigint, n_documents bigint, n_tokens bigint, "
    "n_bytes bigint, dictionary_sha256 string"
)
# A shard's sort key (``place``) is its partition id times this value, plus its index within the partition.
_MAX_SHARDS_PER_PARTITION = 1 << 20
_SHORT_DOCUMENT_BYTES = 8192
_TOKENS_PER_READ = 1 << 21


@dataclass(frozen=True)
class StoreSettings:
    """Token store write settings. The dictionary is trained on the short documents in a sample of ``sample_documents``."""

    tokenizer_path: str
    end_id: int
    dictionary_bytes: int = 112_640
    sample_documents: int = 2000
    level: int = 3
    shard_bytes: int = 256 << 20

    def encode(self, texts: pa.Array) -> Ragged:
        """Tokenize each text and append ``end_id``."""
        return encoder_for(self.tokenizer_path).encode(texts).with_last(self.end_id)


def write_token_store(
    docs_df: DataFrame, path: str, settings: StoreSettings
) -> DataFrame:
    """Write each document's token ids, followed by ``end_id``, to a new store at ``path`` and return the manifest.

    A null or empty text is stored as ``end_id`` alone. Rows with a null ``doc_id`` sort first, and rows with a
    duplicate ``doc_id`` are all stored, ordered by text. Empty input produces a store with no shards. Texts are
    range-partitioned by ``doc_id`` in a single shuffle, and each task streams its partition into shards.
    """
    spark = docs_df.sparkSession
    texts_df = select_texts(docs_df)
    root = qualify_path(spark, path)
    if Folder(spark, root).names():
        raise FileExistsError(f"{root} is not empty")
    dictionary = _train_dictionary(texts_df, settings)
    write_file(spark, f"{root}/dictionary.zstd", dictionary)
    Folder(spark, root).create("shards")

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        pending_batches = split_batches_by_size(
            batches, "text", min(BATCH_BYTES, settings.shard_bytes)
        )
        for shard_index, first_batch in enumerate(pending_batches):
            sort_key = (
                TaskContext.get().partitionId() * _MAX_SHARDS_PER_PARTITION
                + shard_index
            )
            name = f"shards/{sort_key:014d}-{uuid.uuid4().hex}.tok"
            metadata = _write_shard(
                f"{root}/{name}",
                chain([first_batch], pending_batches),
                dictionary,
                settings,
            )
            yield {
                column: [value]
                for column, value in {
                    "place": sort_key,
                    "shard": name,
                    **metadata,
                }.items()
            }

    sorted_df = texts_df.repartitionByRange("doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    map_partitions(sorted_df, write_shards, _MANIFEST_SCHEMA).write.parquet(
        f"{root}/manifest"
    )
    return read_manifest(spark, root)


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, one row per shard, and add ``start``, the number of tokens in all preceding shards."""
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    return with_prefix_sums(
        manifest_df, "place", 256 * _MAX_SHARDS_PER_PARTITION, start="n_tokens"
    )


def read_token_store(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``stored_bytes`` and ``ids``.

    ``ids`` is an array, or binary little-endian unsigned 32-bit integers if ``packed`` is true. The job fails if a
    shard is truncated, is corrupt or was written with a different dictionary.
    """
    root = qualify_path(spark, path)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
            with _Shard(root, manifest_row["shard"]) as shard:
                starts = lengths_to_offsets(shard.index["n_tokens"])[:-1]
                split_points = np.flatnonzero(np.diff(starts // _TOKENS_PER_READ)) + 1
                for entries, entry_starts in zip(
                    np.split(shard.index, split_points), np.split(starts, split_points)
                ):
                    ids = shard.read(entries)
                    yield {
                        "doc_id": pa.array(
                            entries["doc_id"].copy(), mask=~entries["has_id"]
                        ),
                        "start": manifest_row["start"] + entry_starts,
                        "n_tokens": ids.lengths,
                        "stored_bytes": entries["size"].astype(np.int64),
                        "ids": ids.to_binary() if packed else ids.to_lists(),
                    }

    manifest_df = read_manifest(spark, root).select("shard", "start")
    # Each manifest row represents a whole file, so base parallelism on the shard count rather than on row size.
    n_partitions = max(
        1, spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root}/manifest").count()
    )
    ids_type = "binary" if packed else "array<int>"
    schema = f"doc_id bigint, start bigint, n_tokens bigint, stored_bytes bigint, ids {ids_type}"
    return map_partitions(manifest_df.repartition(n_partitions), read_shards, schema)


def fetch_document(spark: SparkSession, path: str, doc_id: int) -> list[int] | None:
    """Return the token ids of the first document with ``doc_id``, or None. Reads only one shard index and one frame."""
    root = qualify_path(spark, path)
    manifest_df = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{root}/manifest")
    manifest_row = (
        manifest_df.filter(lit(doc_id).between(col("first_doc_id"), col("last_doc_id")))
        .orderBy("place")
        .first()
    )
    if manifest_row is None:
        return None
    with _Shard(root, manifest_row.shard) as shard:
        entries = shard.index[
            shard.index["has_id"] & (shard.index["doc_id"] == doc_id)
        ][:1]
        return shard.read(entries).values.tolist() if len(entries) else None


def _train_dictionary(texts_df: DataFrame, settings: StoreSettings) -> bytes:
    sample_df = sample_training_rows(texts_df, "doc_id", settings.sample_documents)
    short_docs_df = sample_df.filter(octet_length("text") <= _SHORT_DOCUMENT_BYTES)
    encoded_df = map_batches(
        short_docs_df,
        lambda batch: {"ids": settings.encode(batch["text"]).to_binary()},
        "ids binary",
    )
    samples = [bytes(row.ids) for row in encoded_df.collect()]
    try:
        return zstandard.train_dictionary(
            settings.dictionary_bytes, samples, level=settings.level
        ).as_bytes()
    except zstandard.ZstdError:
        # Not enough training data. Fall back to a raw-content dictionary, which can be any bytes.
        return b"".join(samples)[: settings.dictionary_bytes]


def _write_shard(
    uri: str,
    batches: Iterable[pa.RecordBatch],
    dictionary: bytes,
    settings: StoreSettings,
) -> dict:
    """Write ``batches`` until they are exhausted or the shard is full, and return the shard's manifest metadata."""
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    compression_dict.precompute_compress(level=settings.level)
    compressor = zstandard.ZstdCompressor(
        settings.level, compression_dict, write_checksum=True, write_dict_id=False
    )
    digest = hashlib.sha256(dictionary)
    fs, path = _resolve_filesystem(uri)
    index_parts = []
    with fs.open_output_stream(path, compression=None) as out:
        out.write(
            _HEADER.pack(
                _MAGIC,
                encoder_for(settings.tokenizer_path).id_type.itemsize,
                digest.digest(),
            )
        )
        for batch in batches:
            ids = settings.encode(batch["text"])
            frames = [compressor.compress(row) for row in ids]
            entries = np.zeros(len(batch), _INDEX_ENTRY_DTYPE)
            entries["has_id"], entries["doc_id"] = batch["doc_id"].is_valid(), batch[
                "doc_id"
            ].fill_null(0)
            entries["size"], entries["n_tokens"] = [
                len(frame) for frame in frames
            ], ids.lengths
            entries["offset"] = out.tell() + lengths_to_offsets(entries["size"])[:-1]
            index_parts.append(entries)
            out.write(b"".join(frames))
            if out.tell() >= settings.shard_bytes:
                break
        index = np.concatenate(index_parts)
        out.write(index.tobytes() + _FOOTER.pack(out.tell(), len(index), _MAGIC))
        file_size = out.tell()
    doc_ids = index["doc_id"][index["has_id"]].tolist() or [None]
    return {
        "first_doc_id": doc_ids[0],
        "last_doc_id": doc_ids[-1],
        "n_documents": len(index),
        "n_tokens": int(index["n_tokens"].sum()),
        "n_bytes": file_size,
        "dictionary_sha256": digest.hexdigest(),
    }


class _Shard:
    """A shard reader that validates the shard against the store's dictionary and loads its index."""

    def __init__(self, root: str, name: str) -> None:
        fs, store_dir = _resolve_filesystem(root)
        with fs.open_input_file(f"{store_dir}/dictionary.zstd") as dictionary_file:
            dictionary = dictionary_file.read()
        self._file = fs.open_input_file(f"{store_dir}/{name}")
        header_magic, self._id_bytes, digest = _HEADER.unpack(
            self._file.read_at(_HEADER.size, 0)
        )
        offset, count, footer_magic = _FOOTER.unpack(
            self._file.read_at(_FOOTER.size, self._file.size() - _FOOTER.size)
        )
        if (header_magic, footer_magic, digest) != (
            _MAGIC,
            _MAGIC,
            hashlib.sha256(dictionary).digest(),
        ):
            self._file.close()
            raise ValueError(
                f"{name} is not a complete shard for the dictionary of {root}"
            )
        self.index = np.frombuffer(
            self._file.read_at(count * _INDEX_ENTRY_DTYPE.itemsize, offset),
            _INDEX_ENTRY_DTYPE,
        )
        self._decompressor = zstandard.ZstdDecompressor(
            zstandard.ZstdCompressionDict(dictionary)
        )

    def __enter__(self) -> "_Shard":
        return self

    def __exit__(self, *_) -> None:
        self._file.close()

    def read(self, entries: np.ndarray) -> Ragged:
        """Read and decompress the token ids for consecutive index entries."""
        frame_offsets = lengths_to_offsets(entries["size"])
        compressed = np.frombuffer(
            self._file.read_at(int(frame_offsets[-1]), int(entries["offset"][0])),
            np.uint8,
        )
        buffers = [
            self._decompressor.decompress(frame)
            for frame in Ragged(compressed, frame_offsets)
        ]
        ids = np.frombuffer(b"".join(buffers), f"<u{self._id_bytes}").astype("<u4")
        return Ragged(
            ids,
            lengths_to_offsets([len(buffer) for buffer in buffers]) // self._id_bytes,
        )


def _resolve_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    if uri.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), re.sub("^file:/*", "/", uri)
    return pyarrow.fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
