"""Tests that statistics from the token length histogram match those computed from the raw lengths."""

import math
import random
from fractions import Fraction

from shelfledger.llm import queries
from shelfledger.llm.tables import resolve_tokenizer_path
from shelfledger.llm.token_counts import (
    length_histogram,
    compute_length_quantiles,
    compute_token_lengths,
    compute_truncation_totals,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    id_order,
    get_reference_token_ids,
)


def test_token_lengths_match_reference_on_edge_case_rows(spark):
    doc_ids, texts = zip(*sorted(EDGE_CASE_ROWS, key=id_order))

    actual = collect_sorted_by_id(
        compute_token_lengths(
            documents(spark, EDGE_CASE_ROWS),
            resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        )
    )

    assert [tuple(row) for row in actual] == list(
        zip(doc_ids, map(len, get_reference_token_ids(queries.BYTE_TOKENIZER, texts)))
    )


def test_suffix_sums_truncation_totals_and_quantiles_match_reference(spark):
    rng = random.Random(1)
    raw_lengths = [
        None,
        0,
        255,
        256,
        256,
        257,
        10**9,
        *(rng.randrange(1500) for _ in range(93)),
    ]
    lengths = sorted(length or 0 for length in raw_lengths)
    limits = [0, 1, 255, 256, 700, 10**9, 10**10]
    quantiles = [0, 0.07, 0.5, 0.99, 1]

    histogram_df = length_histogram(
        spark.createDataFrame(
            [(n, "extra") for n in raw_lengths], "n_tokens bigint, rank string"
        )
    )

    def count_retained_tokens(limit: int) -> int:
        return sum(min(length, limit) for length in lengths)

    def build_expected_bin(n: int) -> tuple:
        lengths_at_least = [m for m in lengths if m >= n]
        count_at_most = sum(m <= n for m in lengths)
        return (
            n,
            lengths.count(n),
            len(lengths_at_least),
            sum(lengths_at_least),
            count_retained_tokens(n),
            count_at_most / 100,
            100,
            sum(lengths),
        )

    assert collect_sorted_by_id(histogram_df) == [
        build_expected_bin(n) for n in sorted(set(lengths))
    ]
    assert collect_sorted_by_id(compute_truncation_totals(histogram_df, limits)) == [
        (
            limit,
            sum(n > limit for n in lengths),
            count_retained_tokens(limit),
            sum(lengths) - count_retained_tokens(limit),
        )
        for limit in limits
    ]
    assert collect_sorted_by_id(compute_length_quantiles(histogram_df, quantiles)) == [
        (quantile, lengths[max(0, math.ceil(Fraction(str(quantile)) * 100) - 1)])
        for quantile in quantiles
    ]


def test_empty_input_returns_empty_histogram(spark):
    assert length_histogram(
        compute_token_lengths(
            documents(spark, []), resolve_tokenizer_path(queries.BYTE_TOKENIZER)
        )
    ).isEmpty()


def test_histogram_covers_every_document(spark, data_root):
    texts = [
        row.text
        for row in spark.read.parquet(
            f"{data_root}/sf0.001/documents.parquet"
        ).collect()
    ]

    first_bin = collect_sorted_by_id(
        queries.token_length_histogram(spark, f"{data_root}/sf0.001")
    )[0]

    assert first_bin.documents_at_least == len(texts)
    assert first_bin.tokens_at_least == sum(
        map(len, get_reference_token_ids(queries.BYTE_TOKENIZER, texts))
    )
