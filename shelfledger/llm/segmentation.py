"""SentencePiece encoding and decoding, with N-best segmentation of whole texts.

A segmentation's score is the sum of its pieces' log probabilities. A unigram model provides these directly. A BPE
model only ranks its pieces, so they are assigned Zipf-Mandelbrot probabilities by rank. The best segmentation then
decodes to the same text as the model's greedy merges, but may use different pieces.

Each text is split into chunks at boundaries that no piece spans. Its N best segmentations differ from the best only
in the N - 1 chunks whose second-best path has the smallest score loss, so only those are searched further.
"""

import heapq
from collections.abc import Callable
from functools import cache, lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    posexplode,
    reverse,
    size,
    struct,
    transform,
)
from sentencepiece import SentencePieceProcessor

from shelfledger.llm.lattice import NO_ALTERNATIVE, Lattice, Vocabulary
from shelfledger.llm.ragged import Ragged, lengths_to_offsets
from shelfledger.llm.runtime import Columns, map_batches
from shelfledger.llm.tables import select_texts

SCORE_UNITS_PER_NAT = 1_000_000

_RANK_SHIFT = 100
_WORD_START = "▁"
_ALTERNATIVES_TYPE = "array<struct<log_prob double, edits array<struct<start int, end int, ids array<int>>>>>"
_SCHEMA = f"doc_id bigint, n_tokens bigint, log_prob double, ids array<int>, alternatives {_ALTERNATIVES_TYPE}, round_trip boolean"


def encode_n_best(docs_df: DataFrame, model_path: str, n_best: int = 4) -> DataFrame:
    """Return each row's ``doc_id``, best segmentation (``n_tokens``, ``log_prob``, ``ids``) and alternatives.

    ``alternatives`` holds up to ``n_best - 1`` further segmentations, best first with deterministic tie-breaking.
    Each is stored as ``edits`` that replace ``ids[start:end]``; ``expand_segmentations`` applies them.
    ``round_trip`` is true if ``ids`` decode to the text. Out-of-vocabulary characters and a literal U+2581 use byte
    fallback. A null or empty text has one segmentation with no ids.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        return {
            "doc_id": batch["doc_id"],
            **segment(load_vocabulary(model_path), batch["text"], n_best),
        }

    return map_batches(select_texts(docs_df), encode_batch, _SCHEMA, size=1 << 20)


def expand_segmentations(encoded_df: DataFrame) -> DataFrame:
    """Explode to one row per segmentation: ``doc_id``, ``rank`` (0 is the best), ``log_prob`` and the full ``ids``."""

    def apply_edit(ids: Column, edit: Column) -> Column:
        return concat(
            F.slice(ids, 1, edit.start), edit.ids, F.slice(ids, edit.end + 1, size(ids))
        )

    def expand_alternative(alternative: Column) -> Column:
        ids = aggregate(reverse(alternative.edits), col("ids"), apply_edit)
        return struct(alternative.log_prob.alias("log_prob"), ids.alias("ids"))

    segmentations = concat(
        array(struct("log_prob", "ids")), transform("alternatives", expand_alternative)
    )
    return encoded_df.select(
        "doc_id", posexplode(segmentations).alias("rank", "one")
    ).select("doc_id", "rank", "one.*")


def decode_pieces(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode each row's ``ids`` and return ``doc_id`` and ``text``.

    Null arrays decode to an empty string. Null, unknown and control ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """

    def decode_batch(batch: pa.RecordBatch) -> Columns:
        vocabulary = load_vocabulary(model_path)
        id_lists = batch["ids"]
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        is_valid = (ids >= 0) & (ids < len(vocabulary.scores))
        offsets = lengths_to_offsets(is_valid)[
            lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
        ]
        raw_texts = (
            _ids_to_bytes(vocabulary, Ragged(ids[is_valid], offsets))
            .to_binary()
            .to_pylist()
        )
        return {
            "doc_id": batch["doc_id"],
            "text": [
                raw.removeprefix(b" ").decode(errors="replace") for raw in raw_texts
            ],
        }

    ids_df = encoded_df.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(ids AS array<bigint>) AS ids"
    )
    return map_batches(ids_df, decode_batch, "doc_id bigint, text string", by="ids")


@lru_cache(maxsize=1)
def load_vocabulary(model_path: str) -> Vocabulary:
    """Load the vocabulary of a model, which must use byte fallback, a dummy prefix and identity normalization."""
    model = SentencePieceProcessor(model_file=model_path)
    byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
    if not all(map(model.is_byte, byte_ids)) or model.normalize(
        "ﬁ  A"
    ) != " ﬁ  A".replace(" ", _WORD_START):
        raise ValueError(f"{model_path} cannot encode every text without loss")
    ids = range(len(model))
    pieces = [
        model.id_to_piece(piece_id).replace(_WORD_START, " ").encode()
        for piece_id in ids
    ]
    pieces = [
        (
            b""
            if model.is_control(piece_id) or model.is_unknown(piece_id)
            else pieces[piece_id]
        )
        for piece_id in ids
    ]
    for byte, piece_id in enumerate(byte_ids):
        pieces[piece_id] = bytes([byte])
    is_normal = np.array(
        [bool(pieces[piece_id]) and not model.is_byte(piece_id) for piece_id in ids]
    )
    log_probs = np.array([model.get_score(piece_id) for piece_id in ids])
    # Integer scores are BPE merge ranks, and piece ids are in rank order.
    if np.array_equal(log_probs, log_probs.round()):
        weights = 1 / (np.cumsum(is_normal) + _RANK_SHIFT)
        log_probs = np.log(weights / weights[is_normal].sum())
    log_probs[~is_normal] = log_probs[is_normal].min()
    return Vocabulary(pieces, (log_probs * SCORE_UNITS_PER_NAT).round(), byte_ids)


def segment(vocabulary: Vocabulary, texts: pa.Array, n_best: int) -> Columns:
    """Compute the segmentation columns of ``encode_n_best`` for one batch of texts."""
    raw = Ragged.of_bytes(texts)
    non_empty = raw.lengths > 0
    prefixed = Ragged(
        np.insert(raw.values, raw.offsets[:-1][non_empty], ord(" ")),
        lengths_to_offsets(raw.lengths + non_empty),
    )
    chunks = vocabulary.cut(prefixed)
    lattice = Lattice(vocabulary, Ragged.of_bytes(chunks.distinct))
    ids = chunks.concatenate(lattice.best_ids)
    scores = chunks.total(lattice.best_scores)
    id_offsets = lattice.best_ids.offsets
    id_counts = lattice.best_ids.lengths

    @cache
    def get_alt_paths(chunk_index: int) -> list[tuple[int, list[int]]]:
        best_ids = lattice.best_ids.values[
            id_offsets[chunk_index] : id_offsets[chunk_index + 1]
        ].tolist()
        return list(
            islice(
                (path for path in lattice.paths(chunk_index) if path[1] != best_ids),
                n_best - 1,
            )
        )

    alternatives = [
        [
            ((score - loss) / SCORE_UNITS_PER_NAT, edits)
            for loss, edits in _find_alternative_segmentations(
                indices,
                lattice.regrets[indices],
                id_counts[indices],
                get_alt_paths,
                n_best,
            )
        ]
        for indices, score in zip(chunks.uses, scores.tolist())
    ]
    return {
        "n_tokens": ids.lengths,
        "log_prob": scores / SCORE_UNITS_PER_NAT,
        "ids": ids.to_lists(),
        "alternatives": alternatives,
        "round_trip": pc.equal(
            _ids_to_bytes(vocabulary, ids).to_binary(), prefixed.to_binary()
        ),
    }


def _find_alternative_segmentations(
    chunk_indices: np.ndarray,
    regrets: np.ndarray,
    id_counts: np.ndarray,
    get_alt_paths: Callable,
    n_best: int,
) -> list[tuple[int, list]]:
    """Return the score loss and edits for the second- to N-th-best segmentations of one text."""
    ends, beam = np.cumsum(id_counts), [(0, [])]
    threshold = (
        np.partition(regrets, n_best - 1)[n_best - 1]
        if len(regrets) >= n_best
        else NO_ALTERNATIVE
    )
    candidates = np.flatnonzero(regrets <= min(threshold, NO_ALTERNATIVE - 1))
    for position in sorted(
        candidates[regrets[candidates].argsort(kind="stable")[: n_best - 1]].tolist()
    ):
        start, end = ends.item(position) - id_counts.item(position), ends.item(position)
        expansions = [
            (loss + path_loss, [*edits, (start, end, ids)])
            for loss, edits in beam
            for path_loss, ids in get_alt_paths(chunk_indices.item(position))
        ]
        beam = heapq.nsmallest(n_best, beam + expansions)
    return beam[1:]


def _ids_to_bytes(vocabulary: Vocabulary, ids: Ragged) -> Ragged:
    return Ragged.of_bytes(vocabulary.spellings.to_binary().take(ids.values)).joined(
        ids.offsets
    )
