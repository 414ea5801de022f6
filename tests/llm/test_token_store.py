"""Tests for lossless, ordered token store round trips and single-document lookups."""

import shutil
import zlib
from itertools import accumulate

import numpy as np
import pytest
import zstandard

from shelfledger.llm import queries
from shelfledger.llm.tables import resolve_tokenizer_path
from shelfledger.llm.token_store import (
    StoreSettings,
    fetch_document,
    read_token_store,
    write_token_store,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    collect_sorted_by_id,
    documents,
    id_order,
    get_reference_token_ids,
    generate_prose,
)

ROWS = sorted(
    [*EDGE_CASE_ROWS, *((100 + 3 * n, generate_prose(n, 30)) for n in range(600))],
    key=id_order,
)


def settings() -> StoreSettings:
    return StoreSettings(
        resolve_tokenizer_path(queries.BYTE_TOKENIZER),
        end_id=0,
        dictionary_bytes=4096,
        shard_bytes=20_000,
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    store_dir = tmp_path_factory.mktemp("tokens") / "a store"
    write_token_store(documents(spark, reversed(ROWS)), str(store_dir), settings())
    return store_dir


@pytest.fixture(scope="module")
def expected():
    return [
        [*ids, 0]
        for ids in get_reference_token_ids(
            queries.BYTE_TOKENIZER, [text for _, text in ROWS]
        )
    ]


def test_edge_case_rows_round_trip_in_order_across_shards(spark, store, expected):
    shards = list((store / "shards").iterdir())
    # Simulate an orphaned shard left by a failed task attempt.
    shutil.copy(shards[0], store / "shards" / "00000000000000-lost.tok")

    actual = (
        read_token_store(spark, str(store))
        .orderBy("start")
        .select("doc_id", "start", "n_tokens", "ids")
        .collect()
    )

    start_offsets = accumulate(map(len, expected), initial=0)
    assert len(shards) > 2
    assert actual == [
        (row[0], start, len(ids), ids)
        for row, start, ids in zip(ROWS, start_offsets, expected)
    ]


def test_fetches_single_documents_via_index(spark, store, expected):
    for i in (1, 300, len(ROWS) - 1):
        assert fetch_document(spark, str(store), ROWS[i][0]) == expected[i]
    assert (
        fetch_document(spark, str(store), 101) is None
        and fetch_document(spark, str(store), 0) is None
    )


def test_dictionary_improves_compression_of_short_documents(spark, store, expected):
    baseline_compressor = zstandard.ZstdCompressor(write_checksum=True)
    baseline_bytes = sum(
        len(baseline_compressor.compress(np.array(ids, "<u2")))
        for ids in expected
        if len(ids) < 200
    )

    stored_bytes = (
        read_token_store(spark, str(store))
        .filter("n_tokens < 200")
        .groupBy()
        .sum("stored_bytes")
        .first()[0]
    )

    assert stored_bytes < 0.8 * baseline_bytes


def test_rejects_mismatched_dictionary_and_non_empty_output_directory(
    spark, store, tmp_path
):
    shutil.copytree(store, tmp_path / "copy")
    (tmp_path / "copy" / "dictionary.zstd").write_bytes(b"another dictionary")

    with pytest.raises(ValueError, match="dictionary"):
        fetch_document(spark, str(tmp_path / "copy"), 100)
    with pytest.raises(FileExistsError):
        write_token_store(documents(spark, ROWS[:1]), str(store), settings())


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_prose(1, 2000))]])
def test_stores_tables_too_small_for_dictionary_training(spark, tmp_path, rows):
    write_token_store(documents(spark, rows), str(tmp_path), settings())

    actual = [row.ids[:-1] for row in read_token_store(spark, str(tmp_path)).collect()]

    assert actual == get_reference_token_ids(
        queries.BYTE_TOKENIZER, [text for _, text in rows]
    )


def test_query_reports_checksums_of_uint32_token_ids(spark, data_root):
    docs = collect_sorted_by_id(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    )

    actual = collect_sorted_by_id(
        queries.stored_token_ids(spark, f"{data_root}/sf0.001")
    )

    expected_arrays = [
        np.array([*ids, 0], "<u4")
        for ids in get_reference_token_ids(
            queries.BYTE_TOKENIZER, [row.text for row in docs]
        )
    ]
    assert [row.ids_crc32 for row in actual] == [
        zlib.crc32(array) for array in expected_arrays
    ]
