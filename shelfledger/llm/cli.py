"""CLI for the corpus operators. Each command writes the result of a predefined query to a new Parquet directory."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfledger.llm import queries
from shelfledger.session import build_session

COMMANDS = {
    "assess-quality": queries.quality_verdicts,
    "find-near-duplicates": queries.near_duplicate_groups,
    "fingerprint": queries.document_fingerprints,
    "scan-secrets": queries.secret_findings,
    "scan-licenses": queries.license_findings,
    "extract-main-text": queries.page_main_texts,
    "segment": queries.best_segmentations,
    "count-tokens": queries.token_length_histogram,
    "plan-packing": queries.packed_documents,
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    parser = argparse.ArgumentParser(
        prog=__package__, description="Prepare a text corpus for training."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, query in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="a folder with documents.parquet or pages.parquet",
        )
        subparser.add_argument(
            "--output-path", required=True, help="a folder that does not exist yet"
        )
    options = parser.parse_args(argv)
    COMMANDS[options.command](spark or build_session(), options.data_dir).write.parquet(
        options.output_path
    )
