"""End-to-end tests that the packed output reflects every stage of the corpus pipeline."""

import corpus_pipeline
from shelfledger.llm.queries import WORD_TOKENIZER
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    get_reference_token_ids,
    generate_prose,
)


def test_filters_deduplicates_and_masks_secrets_before_packing(spark, tmp_path):
    # The password is a fake test value.
    rows = [
        *EDGE_CASE_ROWS,
        (20, generate_prose(2, 90) + " again"),
        (21, "buy ### now " * 40),
    ]
    rows.append((22, generate_prose(9, 80) + " password=a1b2c3d4e5"))
    documents(spark, rows).write.parquet(str(tmp_path / "documents.parquet"))

    plan_df = corpus_pipeline.run(spark, str(tmp_path))

    expected_texts = {
        None: generate_prose(3, 70),
        6: generate_prose(1, 30_000),
        7: generate_prose(2, 90),
        22: generate_prose(9, 80) + " password=[SECRET]",
    }
    expected_lengths = [
        len(ids) + 1
        for ids in get_reference_token_ids(WORD_TOKENIZER, expected_texts.values())
    ]
    assert collect_sorted_by_id(plan_df.groupBy("doc_id").sum("length")) == list(
        zip(expected_texts, expected_lengths)
    )


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))

    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
