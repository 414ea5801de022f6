"""Tests for quality rules against hand-computed cases and Python and SQL reference implementations."""

import re
from collections import Counter

from shelfledger.llm import queries
from shelfledger.llm.quality import (
    BASE_COUNTS_SQL,
    QualityRule,
    assess_quality,
    filter_by_quality_rules,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    id_order,
    make_documents_df,
    generate_prose,
)


def compute_reference_counts(text: str | None) -> tuple:
    words = re.findall("[^ \t-\r]+", text or "")
    lines = [line for line in (text or "").split("\n") if re.search("[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_match_reference_on_edge_case_rows(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a b c a b c d\n\n\na b c a b c d\n#|"),
        (21, "a a a"),
        (22, "a a a a"),
    ]

    actual = collect_sorted_by_id(assess_quality(documents(spark, rows)))

    assert [tuple(row[:6]) for row in actual] == [
        (doc_id, *compute_reference_counts(text))
        for doc_id, text in sorted(rows, key=id_order)
    ]


def test_each_rule_rejects_violating_document(spark):
    words = generate_prose(1, 200).split()
    lines = generate_prose(1, 200).split("\n")
    text_by_failed_rule = {
        "": generate_prose(1, 50),
        "word_count": generate_prose(1, 49),
        "repeated_word_ratio": " ".join(words[:40] * 3),
        "mean_word_length": " ".join(
            word if len(word) < 4 else word * 2 for word in words
        ),
        "symbol_ratio": " ".join(word + "#" * (len(word) > 9) for word in words),
        "capital_ratio": " ".join(words).upper(),
        "stop_word_ratio": " ".join(word[:6] for word in words if len(word) > 4),
        "duplicate_line_ratio": "".join(f"{line}\nhome\n" for line in lines)
        + "home\n" * 3,
        "bullet_line_ratio": "\n".join(f" - {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}.. " for line in lines),
    }

    actual = collect_sorted_by_id(
        assess_quality(make_documents_df(spark, text_by_failed_rule.values()))
    )

    assert [row.failed_rules for row in actual] == list(text_by_failed_rule)
    assert [row.kept for row in actual] == [True] + [False] * 9
    assert [row.base_failed for row in actual] == [False, True, True] + [False] * 7


def test_value_equal_to_threshold_passes(spark):
    rules = [QualityRule("repeats", "n_repeat_words", "n_words", high=0.5)]

    actual = collect_sorted_by_id(
        assess_quality(
            make_documents_df(spark, ["a a a a 1 2 3 4", "a a a a 1 2 3", None]), rules
        )
    )

    assert [(row.repeats, row.kept) for row in actual] == [
        (0.5, True),
        (4 / 7, False),
        (None, True),
    ]


def test_filter_returns_full_rows_without_python_udf_or_shuffle(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    filtered_df = filter_by_quality_rules(docs_df)

    assert collect_sorted_by_id(filtered_df) == [
        row
        for row in collect_sorted_by_id(docs_df)
        if row.doc_id in (None, 6, 7, 2**63 - 1)
    ]
    assert not re.search(
        "Exchange|EvalPython|InArrow",
        filtered_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert (
        filtered_df.columns == docs_df.columns
        and assess_quality(documents(spark, [])).isEmpty()
    )


def test_verdicts_match_sql_and_labels(spark, data_root):
    verdicts_df = queries.quality_verdicts(spark, f"{data_root}/sf0.001")
    labelled_df = verdicts_df.join(
        spark.read.parquet(f"{data_root}/sf0.001/labels.parquet"), "doc_id"
    )

    assert_matches_sql(verdicts_df, BASE_COUNTS_SQL, f"{data_root}/sf0.001")
    assert (
        labelled_df.filter("n_words >= 50")
        .selectExpr("avg(INT(INT(kept) = quality))")
        .first()[0]
        > 0.98
    )
