"""Test that a corpus CLI command writes its output and does not overwrite an existing directory."""

import pytest
from pyspark.errors import AnalysisException

from shelfledger.llm.cli import main
from tests.llm.corpus import collect_sorted_by_id, make_documents_df


def test_command_writes_output_and_fails_if_path_exists(spark, tmp_path):
    make_documents_df(spark, ["one\ntwo\none", None]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    args = [
        "fingerprint",
        "--data-dir",
        str(tmp_path),
        "--output-path",
        f"{tmp_path}/out",
    ]

    main(args, spark)

    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        main(args, spark)
    assert collect_sorted_by_id(
        spark.read.parquet(f"{tmp_path}/out").select("doc_id", "n_paragraphs")
    ) == [(0, 2), (1, 0)]
