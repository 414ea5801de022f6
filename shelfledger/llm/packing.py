"""Pack examples into training sequences using vector bin packing with the dot-product heuristic.

Each sequence has three limits: tokens, segments, and tokens that contribute to the loss. Call ``split_documents`` or
``split_conversations``, then ``assign_pieces_to_sequences``, then ``assemble_sequences``. Token ids are serialized as
little-endian unsigned 32-bit integers, and loss masks as one byte per token.
"""

import math
from collections.abc import Collection
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    Column,
    aggregate,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfledger.functions.columns import with_columns
from shelfledger.llm.frames import Stored
from shelfledger.llm.ragged import Ragged, lengths_to_offsets
from shelfledger.llm.runtime import Columns, map_batches, ship_library
from shelfledger.llm.tables import select_texts, sanitize_text
from shelfledger.llm.tokenizing import BATCH_BYTES, encoder_for
from shelfledger.operators.running import OrderedGroups, total

_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, loss_tokens bigint, doc_tokens bigint, ids binary, loss_mask binary"


@dataclass(frozen=True)
class SequenceLimits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 4096
    segments: int = 128
    loss_tokens: int = 4096

    def __post_init__(self) -> None:
        if min(astuple(self)) < 1:
            raise ValueError("every limit must be at least 1")


def split_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and split it into pieces only if it exceeds the sequence limits.

    A piece has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``loss_tokens``, ``doc_tokens``,
    ``ids`` and ``loss_mask``. All tokens contribute to the loss. A null or empty text yields one EOS-only piece.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        token_ids = encoder_for(tokenizer_path).encode(batch["text"]).with_last(eos_id)
        return _cut(
            batch["doc_id"], token_ids, np.ones(len(token_ids.values), np.uint8), limits
        )

    return map_batches(
        select_texts(docs), tokenize_and_split, _PIECE_SCHEMA, size=BATCH_BYTES
    )


def split_conversations(
    turns: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    limits: SequenceLimits = SequenceLimits(),
    loss_roles: Collection[str] = ("assistant",),
    turns_per_example: int = 1024,
) -> DataFrame:
    """Tokenize conversations into pieces, with ``conv_id`` as ``doc_id``. Only ``loss_roles`` contribute to the loss.

    Turns are deduplicated, ordered by ``turn``, ``role`` and ``text`` (nulls first), and each followed by ``eos_id``.
    A new example starts every ``turns_per_example`` turns, regardless of their numbering, so a very long
    conversation never has to fit in one row or task. If that boundary falls among turns with the same number and
    role, a hash of their text breaks the tie.
    """

    def tokenize_and_split(batch: pa.RecordBatch) -> Columns:
        flat_turns = batch["turns"].flatten()
        token_ids = (
            encoder_for(tokenizer_path)
            .encode(flat_turns.field("text"))
            .with_last(eos_id)
        )
        loss_mask = np.repeat(
            flat_turns.field("bears_loss").to_numpy(zero_copy_only=False),
            token_ids.lengths,
        ).astype(np.uint8)
        return _cut(
            batch["conv_id"],
            token_ids.joined(
                lengths_to_offsets(batch["turns"].value_lengths().to_numpy())
            ),
            loss_mask,
            limits,
        )

    distinct_turns = turns.selectExpr(
        "CAST(conv_id AS bigint) AS conv_id",
        "turn",
        "role",
        f"{sanitize_text()} AS text",
    ).distinct()
    is_loss_role = coalesce(col("role").isin(*loss_roles), lit(False)).alias(
        "bears_loss"
    )
    sorted_turns = sort_array(
        collect_list(struct("turn", "role", "text", is_loss_role))
    ).alias("turns")
    examples = (
        _with_turn_ordinals(distinct_turns)
        .groupBy("conv_id", expr(f"(ordinal - 1) DIV {turns_per_example}"))
        .agg(sorted_turns)
    )
    return map_batches(
        examples.select("conv_id", "turns"),
        tokenize_and_split,
        _PIECE_SCHEMA,
        by="turns",
        size=4096,
    )


def assign_pieces_to_sequences(
    pieces: DataFrame, limits: SequenceLimits = SequenceLimits(), pool_size: int = 2048
) -> DataFrame:
    """Add each piece's ``sequence_id`` and its ``offset`` in that sequence, preserving all other columns.

    Piece size depends only on ``length`` and ``loss_tokens``, with null treated as 0. A piece that exceeds the limits
    fails the job. Existing assignments are overwritten. Pieces are hash-partitioned by ``doc_id``, ``start`` and size
    into pools of about ``pool_size``, which mixes sources and duplicates, and each pool is packed independently. The
    result does not depend on input partitioning. Sequence ids are unique but may have gaps.
    """
    ship_library(pieces.sparkSession)
    stored = Stored.of(pieces.drop("sequence_id", "offset"), "pieces")
    num_pools = max(1, math.ceil(stored.count / pool_size))
    key_columns = ["doc_id", "start", "length", "loss_tokens"]

    def pack_pool(key: tuple[pa.Scalar], pool: pa.Table) -> pa.Table:
        table = pa.Table.from_struct_array(pool["piece"])
        sortable_columns = [
            field.name for field in table.schema if not pa.types.is_nested(field.type)
        ]
        table = table.sort_by(
            [
                (name, "ascending")
                for name in dict.fromkeys(key_columns + sortable_columns)
            ]
        )
        tokens, loss_tokens = (
            table[name].fill_null(0).to_numpy() for name in ("length", "loss_tokens")
        )
        bins, offsets = pack_by_dot_product(
            np.array([tokens, np.ones(len(table)), loss_tokens]), astuple(limits)
        )
        table = table.append_column(
            "sequence_id", pa.array(bins * num_pools + key[0].as_py())
        )
        return table.append_column("offset", pa.array(offsets))

    schema = (
        StructType([*stored.rows.schema])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    pooled_pieces = stored.rows.select(
        pmod(xxhash64(*key_columns), lit(num_pools)).alias("pool"),
        struct("*").alias("piece"),
    )
    return pooled_pieces.groupBy("pool").applyInArrow(pack_pool, schema)


def assemble_sequences(
    assigned_pieces: DataFrame, pad_id: int, limits: SequenceLimits = SequenceLimits()
) -> DataFrame:
    """Return ``doc_ids``, ``segment_lengths``, ``n_tokens``, and the padded ``ids`` and ``loss_mask`` per sequence.

    Sequences are padded to the token limit, unless their length is a power of two. Padding is masked from the loss.
    """

    def concat_and_pad(field: str, pad_bytes: bytes) -> Column:
        concatenated = aggregate(
            col("parts")[field], lit(b""), lambda acc, part: concat(acc, part)
        )
        pad_length = expr(
            f"IF(bit_count(n_tokens) = 1, 0, CAST({limits.tokens} - n_tokens AS int))"
        )
        return concat(
            concatenated, unhex(repeat(lit(pad_bytes.hex()), pad_length))
        ).alias(field)

    parts = sort_array(
        collect_list(struct("offset", "length", "doc_id", "ids", "loss_mask"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        parts.alias("parts"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.length").alias("segment_lengths"),
        "n_tokens",
        concat_and_pad("ids", pad_id.to_bytes(4, "little")),
        concat_and_pad("loss_mask", bytes(1)),
    )


def pack_by_dot_product(
    demands: np.ndarray, capacity: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bin index and the offset in the first dimension for each item (a column of ``demands``).

    Bins are filled one at a time. Among the items that fit, the one whose demand has the largest dot product with
    the remaining capacity is added (the first on ties), until none fits. Both vectors are normalized by capacity,
    and each dimension is weighted by its total demand, so the scarcest counts most (Panigrahy et al., "Heuristics
    for Vector Bin Packing", 2011).
    """
    demands = np.array(demands, float)
    bin_capacity = np.array(capacity, float)
    if (demands > bin_capacity[:, None]).any() or (demands < 0).any():
        raise ValueError(f"a piece does not fit the limits {capacity}")
    weights = (demands.sum(axis=1) / bin_capacity) / bin_capacity**2
    bins, offsets = np.zeros((2, demands.shape[1]), np.int64)
    unassigned = np.ones(demands.shape[1], bool)
    bin_index = 0
    while unassigned.any():
        remaining = bin_capacity.copy()
        candidates = np.flatnonzero(unassigned)
        while len(candidates):
            candidate_demands = demands[:, candidates]
            best = candidates[np.argmax((weights * remaining) @ candidate_demands)]
            bins[best], offsets[best], unassigned[best] = (
                bin_index,
                bin_capacity[0] - remaining[0],
                False,
            )
            remaining -= demands[:, best]
            candidates = candidates[
                (candidate_demands <= remaining[:, None]).all(axis=0)
                & (candidates != best)
            ]
        bin_index += 1
    return bins, offsets


def _with_turn_ordinals(turns: DataFrame) -> DataFrame:
    """Add a one-based ``ordinal`` per conversation to distinct ``turns``. Long conversations are numbered in slices."""
    keyed_turns = with_columns(turns, conversation="coalesce(string(conv_id), '')")
    order_by = [
        "INT(turn IS NOT NULL)",
        "coalesce(turn, 0)",
        "coalesce(concat('=', role), '')",
        "sha2(text, 256)",
    ]
    return OrderedGroups(keyed_turns, ["conversation"], order_by).running(
        keyed_turns, ordinal=total("1L")
    )


def _cut(
    doc_ids: pa.Array, token_ids: Ragged, loss_mask: np.ndarray, limits: SequenceLimits
) -> Columns:
    """Split each example into the longest pieces that fit a sequence. Examples must be non-empty."""
    loss_prefix_sums = lengths_to_offsets(loss_mask)
    bounds = [0]
    for end in token_ids.offsets[1:].tolist():
        while (start := bounds[-1]) < end:
            loss_limit_end = (
                int(
                    loss_prefix_sums.searchsorted(
                        loss_prefix_sums[start] + limits.loss_tokens, "right"
                    )
                )
                - 1
            )
            bounds.append(min(end, start + limits.tokens, loss_limit_end))
    piece_offsets = np.array(bounds)
    example_indices = token_ids.offsets.searchsorted(piece_offsets[:-1], "right") - 1
    return {
        "doc_id": doc_ids.take(example_indices),
        "start": piece_offsets[:-1] - token_ids.offsets[example_indices],
        "length": np.diff(piece_offsets),
        "loss_tokens": np.diff(loss_prefix_sums[piece_offsets]),
        "doc_tokens": token_ids.lengths[example_indices],
        "ids": Ragged(token_ids.values.astype("<u4"), piece_offsets).to_binary(),
        "loss_mask": Ragged(loss_mask, piece_offsets).to_binary(),
    }
