"""Tests that sequence packing includes each token exactly once, respects all three limits and keeps padding low."""

import random
from collections import defaultdict
from dataclasses import astuple

import numpy as np
import pytest

from shelfledger.llm import packing, queries
from shelfledger.llm.packing import SequenceLimits, pack_by_dot_product
from shelfledger.llm.tables import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_ROWS, documents, get_reference_token_ids


def unpack_uint32(packed: bytes) -> list[int]:
    return np.frombuffer(packed, "<u4").tolist()


def first_fit_decreasing(demands: list[tuple], limits: SequenceLimits) -> int:
    remaining_capacity = np.tile(astuple(limits), (len(demands), 1))
    for demand in sorted(demands, key=lambda demand: -demand[0]):
        remaining_capacity[
            (remaining_capacity >= demand).all(axis=1).argmax()
        ] -= demand
    return (remaining_capacity[:, 1] < limits.segments).sum()


def test_dot_product_heuristic_pairs_complementary_items():
    # First fit in this order would put two long items together and need three bins.
    demands = np.array([[5, 5, 4, 4], [1, 1, 1, 1], [0, 0, 4, 4]])

    bins, offsets = pack_by_dot_product(demands, (10, 4, 5))

    assert (bins.tolist(), offsets.tolist()) == ([0, 1, 0, 1], [4, 4, 0, 0])
    with pytest.raises(ValueError):
        pack_by_dot_product(demands, (10, 4, 3))


def test_assignment_respects_limits_regardless_of_partitioning(spark):
    rng = random.Random(1)
    limits = SequenceLimits(100, 5, 40)
    sizes = [rng.choice([1, 30, rng.randint(1, 100)]) for _ in range(600)]
    rows = [
        (n % 500, 0, size, rng.randint(0, min(size, 40)), "stale", "mine")
        for n, size in enumerate(sizes)
    ]
    schema = "doc_id long, start long, length long, loss_tokens long, offset string, pool string"
    pieces_df = spark.createDataFrame(
        [*rows, (None, None, None, None, None, None)], schema
    )

    assigned_pieces = packing.assign_pieces_to_sequences(
        pieces_df, limits, pool_size=250
    ).collect()

    sequences = defaultdict(list)
    for piece in sorted(
        assigned_pieces, key=lambda piece: (piece.offset, piece.length or 0)
    ):
        assert piece.offset == sum(length for length, _ in sequences[piece.sequence_id])
        sequences[piece.sequence_id].append((piece.length or 0, piece.loss_tokens or 0))
    assert all(
        len(segments) <= 5 and (np.sum(segments, axis=0) <= (100, 40)).all()
        for segments in sequences.values()
    )
    assert len(assigned_pieces) == 601 and len(sequences) < first_fit_decreasing(
        [(row[2], 1, row[3]) for row in rows], limits
    )
    assert set(assigned_pieces) == set(
        packing.assign_pieces_to_sequences(
            pieces_df.repartition(7), limits, pool_size=250
        ).collect()
    )


def test_sequences_contain_each_token_of_edge_case_rows_once(spark):
    limits = SequenceLimits(512, 8, 512)
    pieces_df = packing.split_documents(
        documents(spark, EDGE_CASE_ROWS),
        resolve_tokenizer_path(queries.WORD_TOKENIZER),
        2,
        limits,
    )

    sequences = packing.assemble_sequences(
        packing.assign_pieces_to_sequences(pieces_df, limits), 77777, limits
    ).collect()

    actual = []
    for sequence in sequences:
        ids, n_tokens = unpack_uint32(sequence.ids), sequence.n_tokens
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 512) and set(
            ids[n_tokens:]
        ) <= {77777}
        assert list(sequence.loss_mask) == [1] * n_tokens + [0] * (len(ids) - n_tokens)
        segments = np.split(ids[:n_tokens], np.cumsum(sequence.segment_lengths)[:-1])
        actual += zip(sequence.doc_ids, (segment.tolist() for segment in segments))
    reference_ids = [
        [*ids, 2]
        for ids in get_reference_token_ids(
            queries.WORD_TOKENIZER, [text for _, text in EDGE_CASE_ROWS]
        )
    ]
    expected = [
        (row[0], ids[start : start + 512])
        for row, ids in zip(EDGE_CASE_ROWS, reference_ids)
        for start in range(0, len(ids), 512)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_masks_non_assistant_turns_and_splits_at_loss_token_limit(spark):
    # Synthetic chat turns. Each word is one token.
    turns = [
        (1, 1, "assistant", "one two three"),
        (1, 0, "user", "count please"),
        (1, 0, "user", "count please"),
    ]
    turns += [(1, 2, None, None), (None, None, "assistant", "yes")]
    turns_df = spark.createDataFrame(
        turns, "conv_id long, turn long, role string, text string"
    )

    pieces_df = packing.split_conversations(
        turns_df,
        resolve_tokenizer_path(queries.WORD_TOKENIZER),
        2,
        SequenceLimits(16, 4, 3),
    )

    actual = [
        (row.doc_id, row.start, list(row.loss_mask))
        for row in pieces_df.orderBy("doc_id", "start").collect()
    ]
    assert actual == [(None, 0, [1, 1]), (1, 0, [0, 0, 0, 1, 1, 1]), (1, 6, [1, 0])]


def test_limits_turns_per_example_regardless_of_turn_numbering(spark, tiny_slices):
    # Synthetic chat turns. Each has two tokens: one letter and the end token.
    unnumbered_turns = [
        (1, None, "user", letter) for letter in "abcdefghijklmnopqrstuvwxyz"
    ]
    sparse_turns = [(2, 10**6 * i, "user", "a") for i in range(-1, 2)]
    turns_df = spark.createDataFrame(
        unnumbered_turns + sparse_turns,
        "conv_id long, turn int, role string, text string",
    )

    pieces_df = packing.split_conversations(
        turns_df,
        resolve_tokenizer_path(queries.WORD_TOKENIZER),
        2,
        turns_per_example=10,
    )

    assert sorted((row.doc_id, row.doc_tokens) for row in pieces_df.collect()) == [
        (1, 12),
        (1, 20),
        (1, 20),
        (2, 6),
    ]


def test_empty_input_returns_empty_plan(spark):
    assert queries.packing_plan(documents(spark, [])).isEmpty()


def test_packs_all_documents_with_under_one_percent_padding(spark, data_root):
    plan_df = queries.packed_documents(spark, f"{data_root}/sf0.01")

    doc_count, mean_sequence_length = plan_df.selectExpr(
        "count(DISTINCT doc_id)", "sum(length) / count(DISTINCT sequence_id)"
    ).first()

    assert doc_count == 1000 and 0.99 * 4096 < mean_sequence_length <= 4096
