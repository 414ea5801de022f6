"""Tests for the shared directory and the Spark session helpers."""

from unittest.mock import Mock

import pytest

from shelfledger import session


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    first = session.make_scratch_path(spark, "x")
    second = session.make_scratch_path(spark, "x")

    assert first != second
    assert first.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    mock_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(mock_spark)


def test_default_settings_preserve_existing_config_and_reset_on_exit(spark):
    defaults = {
        "spark.sql.shuffle.partitions": "99",
        "spark.sql.maxPlanStringLength": "999",
    }
    with session.default_settings(spark, defaults):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "2"
        assert spark.conf.get("spark.sql.maxPlanStringLength") == "999"
    assert spark.conf.get("spark.sql.maxPlanStringLength", None) is None


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
