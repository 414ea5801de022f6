"""File-based model registry that stores numbered model versions, each with an evaluation report."""

import logging
from collections.abc import Callable, Mapping
from typing import Any, NamedTuple

from pyspark.sql import SparkSession

from shelfledger.sources.folders import Folder

logger = logging.getLogger(__name__)


class SavedModel(NamedTuple):
    """The path and evaluation report of a saved model."""

    path: str
    report: Mapping[str, Any]


def save_model(
    spark: SparkSession,
    model_path: str,
    write_model: Callable[[str], None],
    report: Mapping[str, Any],
) -> None:
    """Save a new model version and its report, calling ``write_model`` with the path to write the model to."""
    folder = Folder(spark, model_path)
    with folder.publishing(f"version={_get_latest_version(folder) + 1}") as staging_dir:
        write_model(folder.child(f"{staging_dir}/model"))
        folder.write_json(f"{staging_dir}/report.json", report)
    logger.info("saved a model in %s: %s", model_path, report)


def get_latest_model(spark: SparkSession, model_path: str) -> SavedModel:
    """Return the most recently saved model version."""
    folder = Folder(spark, model_path)
    version_dir = f"version={_get_latest_version(folder)}"
    return SavedModel(
        folder.child(f"{version_dir}/model"),
        folder.read_json(f"{version_dir}/report.json"),
    )


def _get_latest_version(folder: Folder) -> int:
    return max(map(int, folder.partitions("version")), default=0)
