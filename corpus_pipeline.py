"""Build a packing plan from raw documents: filter by quality, remove near duplicates, redact secrets, and pack.

Each stage takes a session, the previous stage's output, and the data directory. Its result is materialized in the
shared directory and read back, so losing an executor only recomputes part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfledger.llm.frames import Stored
from shelfledger.llm.near_duplicates import drop_near_duplicates
from shelfledger.llm.quality import filter_by_quality_rules
from shelfledger.llm.queries import packing_plan
from shelfledger.llm.secret_scan import (
    labelled_samples,
    redact_secrets,
    train_secret_model,
)
from shelfledger.llm.tables import DOCUMENTS


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents that pass every quality rule. Null and empty texts are dropped."""
    return filter_by_quality_rules(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one copy of the first document per near-duplicate group. Documents with no words or no id are all kept."""
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets in every document and recompute ``n_chars``. Null text stays null."""
    model = train_secret_model(labelled_samples(docs))
    return redact_secrets(docs, model).withColumn(
        "n_chars", length("text").cast("bigint")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text yields only the end token."""
    return packing_plan(docs)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("secrets", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input yields an empty plan."""
    docs = DOCUMENTS.load(spark, sf_dir)
    for name, stage in STAGES:
        docs = Stored.of(stage(spark, docs, sf_dir), name).rows
    return docs
