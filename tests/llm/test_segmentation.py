"""Tests for n-best segmentation using exhaustive enumeration and encode/decode round trips."""

import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from shelfledger.llm import queries
from shelfledger.llm.lattice import Vocabulary
from shelfledger.llm.segmentation import (
    SCORE_UNITS_PER_NAT,
    decode_pieces,
    encode_n_best,
    expand_segmentations,
    segment,
)
from shelfledger.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, collect_sorted_by_id, documents, id_order


def enumerate_segmentations(text: str, piece_to_id: dict[str, int]) -> list[list[int]]:
    if not text:
        return [[]]
    prefixes = [
        ([piece_to_id[text[:n]]], n)
        for n in range(1, len(text) + 1)
        if text[:n] in piece_to_id
    ]
    prefixes += [] if text[0] in piece_to_id else [(list(text[0].encode()), 1)]
    return [
        prefix + suffix
        for prefix, n in prefixes
        for suffix in enumerate_segmentations(text[n:], piece_to_id)
    ]


@pytest.mark.parametrize("n_best", [1, 2, 7])
@pytest.mark.parametrize("seed", range(4))
def test_n_best_matches_exhaustive_search(seed, n_best):
    rng = random.Random(seed)
    pieces = sorted(
        {"".join(rng.choices("aab é", k=rng.randint(1, 3))) for _ in range(25)} - {"é"}
    )
    piece_to_id = {piece: 256 + i for i, piece in enumerate(pieces)}
    # Use few distinct scores to force many ties.
    scores = [-5] * 256 + [-rng.randint(1, 4) for _ in pieces]
    vocabulary = Vocabulary(
        [bytes([n]) for n in range(256)] + [piece.encode() for piece in pieces],
        scores,
        range(256),
    )
    texts = ["".join(rng.choices("aaabb é日", k=rng.randrange(11))) for _ in range(150)]

    actual = segment(vocabulary, pa.array(texts), n_best)

    for text, best_path, log_prob, alternatives in zip(
        texts, actual["ids"].to_pylist(), actual["log_prob"], actual["alternatives"]
    ):
        paths = [best_path]
        for _, edits in alternatives:
            paths.append(list(best_path))
            for start, end, replacement in reversed(edits):
                paths[-1][start:end] = replacement
        score_by_path = {
            tuple(path): sum(scores[n] for n in path)
            for path in enumerate_segmentations(text and f" {text}", piece_to_id)
        }
        actual_scores = [
            round(value * SCORE_UNITS_PER_NAT)
            for value in (log_prob, *(value for value, _ in alternatives))
        ]
        assert (
            actual_scores
            == [score_by_path[tuple(path)] for path in paths]
            == sorted(score_by_path.values())[::-1][:n_best]
        )
        assert len(set(map(tuple, paths))) == len(paths)


def test_all_segmentations_of_edge_case_rows_round_trip(spark):
    model_path = resolve_tokenizer_path(queries.PIECE_MODEL)
    text_by_id = {doc_id: text or "" for doc_id, text in EDGE_CASE_ROWS}
    encoded_df = encode_n_best(
        documents(spark, EDGE_CASE_ROWS).repartition(8), model_path, n_best=3
    )
    reference_tokenizer = SentencePieceProcessor(model_file=model_path)

    segmentations = expand_segmentations(encoded_df).collect()

    assert len(segmentations) == 3 * len(EDGE_CASE_ROWS) - 4 - 1
    assert all(
        reference_tokenizer.decode(row.ids) == text_by_id[row.doc_id]
        for row in segmentations
    )
    assert collect_sorted_by_id(decode_pieces(encoded_df, model_path)) == [
        (i, text or "") for i, text in sorted(EDGE_CASE_ROWS, key=id_order)
    ]
    assert encode_n_best(documents(spark, []), model_path).isEmpty()


def test_decoding_skips_null_control_and_out_of_range_ids(spark):
    model_path = resolve_tokenizer_path(queries.PIECE_MODEL)
    reference_tokenizer = SentencePieceProcessor(model_file=model_path)
    rows = [
        (0, None),
        (1, [1, None, -3, *reference_tokenizer.encode("Hi  there"), 10**6, 2]),
        (2, [reference_tokenizer.piece_to_id("<0xFF>")]),
    ]

    actual = collect_sorted_by_id(
        decode_pieces(
            spark.createDataFrame(rows, "doc_id long, ids array<int>"), model_path
        )
    )

    assert actual == [(0, ""), (1, "Hi  there"), (2, "�")]


def test_token_count_is_close_to_greedy_bpe(spark, data_root):
    texts = [
        row.text
        for row in spark.read.parquet(
            f"{data_root}/sf0.001/documents.parquet"
        ).collect()
    ]
    bpe_token_count = sum(
        map(
            len,
            SentencePieceProcessor(
                model_file=resolve_tokenizer_path(queries.PIECE_MODEL)
            ).encode(texts),
        )
    )

    encoded_df = queries.best_segmentations(spark, f"{data_root}/sf0.001")

    all_round_trip, token_count = encoded_df.selectExpr(
        "every(round_trip)", "sum(n_tokens)"
    ).first()
    assert (
        all_round_trip and 0.9 * bpe_token_count < token_count < 1.02 * bpe_token_count
    )
