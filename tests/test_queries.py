"""Tests that every query with a reference SQL statement returns exactly the same result as that statement."""

import pytest

from shelfledger.plans import get_query_catalogue, sql
from tests import awkward
from tests.support import assert_matches_reference_sql

QUERIES = get_query_catalogue()
QUERIES_WITH_SQL = [name for name in QUERIES if sql.has_statement(name)]


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    awkward.write_tables(data_dir, seed=0, size=0)
    return str(data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_edge_cases_with_hot_keys_sliced(
    spark, tiny_slices, awkward_dir, name
):
    assert_matches_reference_sql(QUERIES[name](spark, awkward_dir), name, awkward_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_retail_dataset(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    assert_matches_reference_sql(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize(
    "name",
    [
        "stock_levels",
        "events_processed_by_type",
        "stock_rollup",
        "retention_sweep",
        "stream_state_snapshot",
    ],
)
def test_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_reference_sql(QUERIES[name](spark, empty_dir), name, empty_dir)
