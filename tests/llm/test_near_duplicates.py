"""Tests for near-duplicate grouping against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pytest

from shelfledger.llm import frames, near_duplicates, queries
from shelfledger.llm.components import ConnectedComponents
from shelfledger.llm.near_duplicates import (
    COMPONENTS_SQL,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfledger.llm.ragged import Ragged, lengths_to_offsets
from shelfledger.llm.sketching import compute_similarity_sketches
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    make_documents_df,
    generate_prose,
)


def cluster_by_brute_force(texts: list[str]) -> list[tuple]:
    words_by_doc = [re.findall(rb"[^ \t-\r]+", text.encode().lower()) for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in words_by_doc
    ]
    labels = list(range(len(texts)))
    for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2):
        if labels[i] != labels[j] and a and 100 * len(a & b) >= 75 * len(a | b):
            min_label, max_label = sorted([labels[i], labels[j]])
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingles), label, doc_id == label)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


@pytest.mark.parametrize("shared, own", [(1, 0), (3, 1), (60, 10), (3000, 1500)])
def test_sketches_fill_every_slot_and_estimate_jaccard_similarity(shared, own):
    elements = np.random.default_rng(1).integers(
        2**64, size=(100, shared + 2 * own), dtype=np.uint64
    )
    sets = np.concatenate([elements[:, : shared + own], elements[:, own:]])

    sketches = compute_similarity_sketches(
        Ragged(sets.ravel(), lengths_to_offsets([shared + own] * 200)), 240
    )

    errors = (sketches[:100] == sketches[100:]).mean(axis=1) - shared / (
        shared + 2 * own
    )
    assert (
        sketches.max() < 2**64 - 1
        and abs(errors.mean()) < 0.01
        and abs(errors).max() < 0.13
    )


def test_connected_components_resolve_long_chains_without_broadcast(spark, monkeypatch):
    monkeypatch.setattr(frames, "BROADCAST_IDS", -1)
    nodes = random.Random(1).sample(range(60), 60)
    components = ConnectedComponents()

    components.link(
        spark.createDataFrame([*zip(nodes, nodes[1:]), (61, 62)], "a long, b long")
    )

    assert [
        row.label
        for row in collect_sorted_by_id(
            components.label(spark.range(63), "id", "label")
        )
    ] == [0] * 60 + [60, 61, 61]


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request, spark, monkeypatch):
    """Run a test with broadcast joins, then with shuffle joins to simulate a corpus too large to broadcast."""
    if request.param == "shuffled":
        monkeypatch.setattr(frames, "BROADCAST_IDS", -1)
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_groups_match_brute_force_near_similarity_threshold(spark, either_join):
    rng = random.Random(1)
    base_words = generate_prose(1, 120).split()
    chain_words = generate_prose(2, 200).split()
    # Copies mutated so that only some meet the threshold, plus a chain in which only adjacent documents do.
    texts = [
        " ".join(f"x{n % 9}" if rng.random() < 0.03 else word for word in base_words)
        for n in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 100, 10)]
    texts += ["a b c d e f g", "A b C d e f g h", "p q r s t u", "p q r s t u v"] * 2
    texts += ["x y", "X\ty", "x y z", "É", "é", ""] * 2
    rng.shuffle(texts)

    assert collect_sorted_by_id(
        find_near_duplicates(make_documents_df(spark, texts))
    ) == cluster_by_brute_force(texts)


def test_large_candidate_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_verify = near_duplicates._verified

    def count_and_verify(pairs_df, *args):
        pair_counts.append(pairs_df.distinct().count())
        return original_verify(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    shared_prefix_texts = [
        f"{generate_prose(0, 80)} {generate_prose(n, 20)}" for n in range(1, 601)
    ]
    near_duplicate_texts = [f"{generate_prose(999, 100)} copy {n}" for n in range(600)]

    actual = collect_sorted_by_id(
        find_near_duplicates(
            make_documents_df(spark, shared_prefix_texts + near_duplicate_texts)
        )
    )

    assert [row.component_id for row in actual] == [*range(600), *[600] * 600]
    assert sum(pair_counts) < 5 * 1200


def test_deduplication_keeps_one_edge_case_row_per_group(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)

    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_by_id(deduplicated_df) == [
        row
        for row in collect_sorted_by_id(docs_df.distinct())
        if row.doc_id != 2**63 - 1
    ]


def test_groups_match_sql(spark, data_root):
    data_dir = f"{data_root}/sf0.01"

    assert_matches_sql(
        queries.near_duplicate_groups(spark, data_dir), COMPONENTS_SQL, data_dir
    )
