"""Tests for license notices, SPDX tags and expressions against hand-computed cases and reference SQL."""

import pytest

from shelfledger.llm import queries
from shelfledger.llm.license_expressions import (
    PERMISSIVENESS_BY_FAMILY,
    LicensePolicy,
    parse_expression,
)
from shelfledger.llm.license_scan import BASE_NOTICES_SQL, scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_matches_sql,
    collect_sorted_by_id,
    documents,
    make_documents_df,
    generate_prose,
)

# These notices are synthetic test data and do not license anything.
TEXTS = [
    "Released UNDER the\n * MIT-License. Also CC BY-NC, cc_by_nc 4.0",
    "thunder the mit licenses; cc by ncé; apache license version 20",
    "a b /* SPDX-License-Identifier: (MIT OR GPL-3.0-only) AND MPL-2.0 */ spdx license identifier means a tag",
    "# SPDX-License-Identifier: MIT AND\n# spdx-license-identifier: Apache-2.0 WITH LLVM-exception -->",
    generate_prose(1, 20_000) + " Apache License, Version 2.0",
]


@pytest.mark.parametrize(
    "text, postfix, freedom",
    [
        ("MIT", "MIT", 0.9),
        (
            "MIT or GPL-2.0+ and CC-BY-NC-SA-4.0",
            "MIT GPL-2.0+ CC-BY-NC-SA-4.0 AND OR",
            0.9,
        ),
        ("(MIT OR GPL-2.0) AND CC-BY-NC-4.0", "MIT GPL-2.0 OR CC-BY-NC-4.0 AND", 0.1),
        (
            "MIT AND GPL-2.0 WITH Classpath-exception-2.0",
            "MIT GPL-2.0 Classpath-exception-2.0 WITH AND",
            0.52,
        ),
        (
            "LicenseRef-own WITH mercy OR AGPL-3.0. More prose",
            "LicenseRef-own mercy WITH AGPL-3.0 OR",
            0.3,
        ),
        pytest.param(
            "(" * 5000 + "CC0-1.0" + ")" * 5000, "CC0-1.0", 1.0, id="deeply nested"
        ),
    ],
)
def test_expressions_follow_operator_precedence(text, postfix, freedom):
    parsed = parse_expression(text)

    assert " ".join(parsed.postfix) == postfix
    assert LicensePolicy(PERMISSIVENESS_BY_FAMILY).evaluate(parsed) == pytest.approx(
        freedom
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "OR",
        "MIT AND",
        "(MIT",
        "()",
        "(A OR B) WITH C",
        "A WITH B WITH C",
        "A WITH (B)",
    ],
)
def test_rejects_malformed_expressions(text):
    assert parse_expression(text) is None


def test_detects_notices_and_tags_with_word_offsets(spark):
    actual = collect_sorted_by_id(scan_licenses(make_documents_df(spark, TEXTS)))

    assert [[finding.word for finding in row.findings] for row in actual] == [
        [1, 3, 6, 9],
        [],
        [2],
        [0, 5],
        [20_000],
    ]
    assert [(row.labels, row.score, row.freedom) for row in actual] == [
        (["cc-by-nc", "mit"], 0.9, 0.1),
        ([], 0.0, None),
        (["gpl-3", "mit", "mpl-2"], 1.0, 0.6),
        (["apache-2", "invalid-expression"], 1.0, 0.0),
        (["apache-2"], 0.9, 0.9),
    ]
    assert actual[2].findings[0].expression == "(MIT OR GPL-3.0-only) AND MPL-2.0"


def test_edge_case_rows_are_returned_without_findings(spark):
    actual = scan_licenses(documents(spark, EDGE_CASE_ROWS)).collect()

    assert [(row.labels, row.score) for row in actual] == [([], 0.0)] * len(
        EDGE_CASE_ROWS
    )
    assert scan_licenses(documents(spark, [])).isEmpty()


def test_base_findings_match_sql(spark, data_root, tmp_path):
    make_documents_df(
        spark, [*TEXTS, *(text for _, text in EDGE_CASE_ROWS)]
    ).toPandas().to_parquet(tmp_path / "documents.parquet")

    for data_dir in (f"{data_root}/sf0.01", str(tmp_path)):
        assert_matches_sql(
            queries.license_findings(spark, data_dir), BASE_NOTICES_SQL, data_dir
        )
