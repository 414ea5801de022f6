"""Command-line interface. Each command's options are generated from its job's signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from datetime import date
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs import activity, corrections, incremental, intake, levels, upkeep
from shelfledger.models import anomalies, forecast, release, rhythm, stockout
from shelfledger.plans import get_query_catalogue
from shelfledger.session import build_session
from shelfledger.streaming import health, progress
from shelfledger.streaming.channels import SkuAvailability, StockoutAlerts
from shelfledger.streaming.dashboards import HourlyMetrics, SalesWindows
from shelfledger.streaming.intake import FeedsToLevels, FeedsToLog, IdempotentIntake
from shelfledger.streaming.keepers import saved_levels
from shelfledger.streaming.matching import TransferMatching
from shelfledger.streaming.runner import StreamJob
from shelfledger.streaming.service import (
    DeadLetterRouter,
    EventStockService,
    StockService,
    processed_by_type,
)
from shelfledger.streaming.subscriber import LevelSubscriber
from shelfledger.streaming.timeouts import ReservationTimeouts


def run_query(
    spark: SparkSession, name: str, data_dir: str, output_path: str
) -> DataFrame:
    """Write the result of a predefined query to a new Parquet directory."""
    queries = get_query_catalogue()
    if name not in queries:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(queries)}"
        )
    queries[name](spark, data_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)


def export_state(spark: SparkSession, state_path: str, output_path: str) -> DataFrame:
    """Export the stock levels in a stock service's saved state to a new Parquet directory."""
    saved_levels(spark, state_path).write.parquet(output_path)
    return spark.read.parquet(output_path)


def export_expired(spark: SparkSession, logs_path: str, output_path: str) -> DataFrame:
    """Export the list of expired log folders, which are safe to delete, to a new Parquet directory."""
    upkeep.list_expired_folders(spark, logs_path).coalesce(1).write.parquet(output_path)
    return spark.read.parquet(output_path)


BATCH_JOBS: dict[str, Callable[..., DataFrame | None]] = {
    "query": run_query,
    "rebuild-levels": levels.rebuild_levels,
    "apply-new-events": incremental.apply_new_events,
    "publish-levels": levels.publish_levels,
    "store-rejects": levels.store_rejects,
    "store-daily-closing": levels.store_daily_closing,
    "normalise-feeds": intake.normalise_feeds,
    "load-archive": intake.load_archive,
    "repair-rejects": corrections.repair_rejects,
    "book-counts": corrections.book_counts,
    "book-corrections": corrections.book_corrections,
    "plan-replenishment": levels.plan_replenishment,
    "compact-level-log": upkeep.compact_level_log,
    "merge-published-levels": upkeep.merge_published_levels,
    "enforce-retention": upkeep.enforce_retention,
    "export-expired": export_expired,
    "sketch-activity": activity.sketch_activity,
    "estimate-activity": activity.estimate_activity,
    "report-progress": progress.report,
    "report-processed": processed_by_type,
    "export-state": export_state,
    "forecast-demand": forecast.forecast_demand,
    "predict-stockouts": stockout.predict_stockouts,
    "predict-releases": release.predict_releases,
    "cluster-demand": rhythm.cluster_demand,
    "rank-unusual-adjustments": anomalies.rank_unusual_adjustments,
}
STREAM_JOBS: dict[str, Callable[..., StreamJob]] = {
    "stock-service": StockService,
    "event-stock-service": EventStockService,
    "feeds-to-levels": FeedsToLevels,
    "feeds-to-log": FeedsToLog,
    "dead-letter-router": DeadLetterRouter,
    "idempotent-intake": IdempotentIntake,
    "level-subscriber": LevelSubscriber,
    "stockout-alerts": StockoutAlerts,
    "sku-availability": SkuAvailability,
    "hourly-metrics": HourlyMetrics,
    "sales-windows": SalesWindows,
    "reservation-timeouts": ReservationTimeouts,
    "transfer-matching": TransferMatching,
}

_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat},
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, creating a Spark session if none is provided."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = spark or build_session()
    command = options.pop("command")
    if command in STREAM_JOBS:
        _run_stream(spark, command, **options)
    else:
        _run_batch(spark, BATCH_JOBS[command], **options)


def _run_batch(
    spark: SparkSession,
    job: Callable[..., DataFrame | None],
    show: bool,
    **options: Any,
) -> None:
    result = job(spark, **options)
    if show and result is not None:
        result.show()


def _run_stream(
    spark: SparkSession,
    name: str,
    every: str | None,
    progress_path: str | None,
    check: str | None,
    backlog: str | None,
    batch_rows: int,
    **options: Any,
) -> None:
    job = STREAM_JOBS[name](spark, **options)
    if check:
        health.HealthMonitor(spark, f"{check}/checks", f"{check}/alerts").check(
            {name: job}
        ).show()
        return
    with progress.recording(job, progress_path) if progress_path else nullcontext():
        if backlog:
            job.work_off(backlog, batch_rows)
        if every:
            job.run_forever(every)
        else:
            job.run_available()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfledger", description="Stock levels from inventory events."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    for name, job in (BATCH_JOBS | STREAM_JOBS).items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name != "spark":
                _add_option(subparser, parameter)
        if name in STREAM_JOBS:
            subparser.add_argument(
                "--every",
                help="such as '10 seconds'; without it, process what is there and stop",
            )
            subparser.add_argument(
                "--progress-path",
                help="a folder in which to record every batch's progress",
            )
            subparser.add_argument(
                "--check",
                help="do not run; record the job's counts, lag and alerts in this folder",
            )
            subparser.add_argument(
                "--backlog",
                help="first move this folder's deliveries to the input, batch by batch",
            )
            subparser.add_argument(
                "--batch-rows",
                type=int,
                default=500_000_000,
                help="rows per batch of the backlog",
            )
        else:
            subparser.add_argument(
                "--show", action="store_true", help="print the first rows of the result"
            )
    return parser


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    param_type = (get_args(parameter.annotation) or [parameter.annotation])[0]
    required = parameter.default is parameter.empty
    parser.add_argument(
        f"--{parameter.name.replace('_', '-')}",
        **_ARGPARSE_KWARGS_BY_TYPE.get(param_type, {"type": param_type}),
        required=required,
        default=None if required else parameter.default,
        help=None if required else "default: %(default)s",
    )
