"""Test that subtracting and decoding (peeling) sketches recovers exactly the paragraphs that differ."""

import random
import re

import xxhash
from pyspark.sql.functions import col, lit

from shelfledger.llm.fingerprints import (
    compare_versions,
    diff_fingerprints,
    fingerprint_documents,
)
from tests.llm.corpus import EDGE_CASE_ROWS, collect_sorted_by_id, documents


def lines(numbers) -> str:
    return "\n".join(f"paragraph {n}" for n in numbers)


def digests(text: str | None) -> set[int]:
    sentences = re.split(r"(?<=[.!?\n])", text or "")
    sentence_pairs = zip(sentences, [*sentences[1:], ""])
    segmented_text = "".join(
        current + "\n" * (len(current.lstrip(" \t")) > 120 and following[:1] == " ")
        for current, following in sentence_pairs
    )
    paragraphs = {line.strip(" \t\v\f\r") for line in segmented_text.split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), seed=42), signed=True)
        for line in paragraphs
    }


def test_compare_versions_recovers_all_differences(spark):
    rng = random.Random(1)
    pairs = [
        (lines(range(3000)), lines(range(2, 3001))),
        (lines(range(900)), lines(range(800, 1700))),
        (None, ""),
    ]
    pairs += [
        (" a\r\n\nb\na", "b\na"),
        (None, lines(range(200))),
        *((text, "one") for _, text in EDGE_CASE_ROWS),
    ]
    pairs += [
        tuple(lines(rng.sample(range(40), rng.randrange(30))) for _ in "ab")
        for _ in range(100)
    ]
    rows = [(n, *pair, "stale") for n, pair in enumerate(pairs)]
    versions_df = spark.createDataFrame(rows, ["n", "text", "new", "fingerprint"])

    result_df = compare_versions(versions_df, ["new"])

    diffs = [row.new_diff for row in collect_sorted_by_id(result_df)]
    for (old, new), diff in zip(
        ((digests(old), digests(new)) for old, new in pairs), diffs, strict=True
    ):
        assert (diff.removed, diff.added) == (sorted(old - new), sorted(new - old))
        assert diff.likeness == (len(old & new) / len(old | new) if old | new else 1.0)
    assert diffs[0].attempts == 1 and diffs[1].attempts > 3
    assert result_df.columns == [*versions_df.columns, "new_diff"]


def test_diff_fingerprints_decodes_small_diffs_and_marks_large_diffs_incomplete(spark):
    rows = [(0, lines(range(500))), (1, lines(range(1, 502))), (2, lines(range(250)))]
    baseline, similar, dissimilar = (
        row.fingerprint
        for row in collect_sorted_by_id(fingerprint_documents(documents(spark, rows)))
    )
    candidates_df = spark.createDataFrame(
        [(0, similar), (1, dissimilar), (2, None)], "n int, other string"
    )

    diffs = [
        row[1]
        for row in collect_sorted_by_id(
            candidates_df.select("n", diff_fingerprints(lit(baseline), col("other")))
        )
    ]

    assert diffs[0] == (
        list(digests(lines([0]))),
        sorted(digests(lines([500, 501]))),
        True,
    )
    assert not diffs[1].complete and diffs[2] is None


def test_equal_texts_have_equal_fingerprints(spark):
    rows = fingerprint_documents(documents(spark, EDGE_CASE_ROWS)).collect()

    fingerprints = {row.doc_id: row.fingerprint for row in rows}
    assert len(rows) == len(EDGE_CASE_ROWS) and len(set(fingerprints.values())) == 7
    assert (
        fingerprints[1] == fingerprints[2] == fingerprints[3]
        and fingerprints[7] == fingerprints[2**63 - 1]
    )
    assert fingerprint_documents(documents(spark, [])).isEmpty()


def test_edit_in_single_line_text_changes_only_affected_paragraph(spark):
    sentences = [f"Short {n}. {'😀' * 118}{n:02}!" for n in range(10)]
    pairs = [
        (" ".join(sentences), " ".join(["Inserted.", *sentences])),
        ("😀" * 500_000, "😀" * 499_999),
    ]
    pairs += [(f"{'a' * n}. Old", f"{'a' * n}. New") for n in (119, 120)]
    versions_df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)], ["n", "text", "new"]
    )

    diffs = [
        row.new_diff
        for row in collect_sorted_by_id(compare_versions(versions_df, ["new"]))
    ]

    assert [diff.likeness for diff in diffs] == [9 / 11, 0, 0, 1 / 3]
    assert [diff.removed for diff in diffs] == [
        sorted(digests(old) - digests(new)) for old, new in pairs
    ]
