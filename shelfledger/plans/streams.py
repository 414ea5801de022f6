"""Queries that replay a stored log through a streaming job in multiple micro-batches and return its output."""

import logging
from collections.abc import Callable
from contextlib import ExitStack
from datetime import UTC, datetime
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from shelfledger.jobs.corrections import book_corrections
from shelfledger.operators import running
from shelfledger.operators.running import OrderedGroups
from shelfledger.session import make_scratch_path, run_concurrently
from shelfledger.sources.replay import LogReplay
from shelfledger.sources.tables import (
    EVENT_MESSAGES,
    FEEDS,
    INVENTORY_EVENTS,
    LOCATIONS,
    STOCK_COUNTS,
    STOCK_LEVEL_LOG,
    Table,
)
from shelfledger.streaming import drill, health, progress
from shelfledger.streaming.channels import SkuAvailability, StockoutAlerts
from shelfledger.streaming.dashboards import HourlyMetrics, SalesWindows
from shelfledger.streaming.intake import (
    FeedIntake,
    FeedsToLevels,
    FeedsToLog,
    IdempotentIntake,
)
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

logger = logging.getLogger(__name__)

Job = TypeVar("Job", bound=StreamJob)

SIMULATED_OUTAGE_START = datetime(2025, 4, 1, tzinfo=UTC)


def stream_stock_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published level per key after the stock service consumes all JSON messages."""
    output_paths = _make_scratch_paths(spark, "levels", "dead-letters", "state")
    return _run_replay_job(
        spark, data_dir, EVENT_MESSAGES, StockService, *output_paths
    ).result()


def stream_service_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the service's outputs per key after restarts between batches and mid-batch."""
    output_paths = _make_scratch_paths(spark, "levels", "dead-letters", "state")
    with LogReplay(spark, data_dir, [EVENT_MESSAGES]) as replay:
        service = StockService(spark, replay.inbox(EVENT_MESSAGES), *output_paths)
        drill.run_with_restarts(service, replay.deliveries())
    return drill.summarize_outputs_by_key(service)


def service_processed_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the service's own accepted-event counts by type after restarts between batches and mid-batch."""
    *output_paths, state_path = _make_scratch_paths(
        spark, "levels", "dead-letters", "state"
    )
    with LogReplay(spark, data_dir, [EVENT_MESSAGES]) as replay:
        service = StockService(
            spark, replay.inbox(EVENT_MESSAGES), *output_paths, state_path
        )
        drill.run_with_restarts(service, replay.deliveries())
    return processed_by_type(spark, state_path)


def stream_level_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every level the service published, with its batch, log position and record timestamp."""
    output_paths = _make_scratch_paths(spark, "levels", "dead-letters", "state")
    return _run_replay_job(
        spark, data_dir, EVENT_MESSAGES, StockService, *output_paths
    ).stock.publications()


def stream_feeds_to_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the three feeds into the service's JSON event log and return it with row numbers per key."""
    output_paths = _make_scratch_paths(
        spark, "log", "quarantine", "levels", "dead-letters", "state"
    )
    with LogReplay(spark, data_dir, FEEDS, position=FeedIntake.position) as replay:
        job = FeedsToLog(
            spark, *map(replay.inbox, FEEDS), LOCATIONS.path(data_dir), *output_paths
        )
        job.run_through(replay.deliveries())
    numbered_df = OrderedGroups(job.result()).running(
        job.result(), key_position=running.total("1L")
    )
    event_id_expr = "get_json_object(payload, '$.eventId') AS event_id"
    return numbered_df.selectExpr(
        event_id_expr,
        "record_key",
        "seq",
        "log_partition",
        "key_position",
        "payload",
        "ingest_ts",
    )


def stream_booked_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected keys' levels after the service applies repairs, timeout releases and count adjustments."""
    output_paths = _make_scratch_paths(spark, "log", "levels", "dead-letters", "state")
    return book_corrections(
        spark,
        INVENTORY_EVENTS.path(data_dir),
        STOCK_COUNTS.path(data_dir),
        *output_paths,
    )


def stream_job_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input health for four jobs during an outage from ``SIMULATED_OUTAGE_START`` and after they catch up."""
    outage_start_micros = int(SIMULATED_OUTAGE_START.timestamp()) * 1_000_000
    single_input_specs = {
        "stream_dedup_events": (
            IdempotentIntake,
            EVENT_MESSAGES,
            "ingest_ts",
            ["canonical", "dead-letters"],
        ),
        "stream_stockout_alerts": (
            StockoutAlerts,
            INVENTORY_EVENTS,
            "ingest_ts",
            ["alerts"],
        ),
        "stream_level_consumer": (
            LevelSubscriber,
            STOCK_LEVEL_LOG,
            "published_ts",
            ["serving", "quarantine"],
        ),
    }
    monitor = health.HealthMonitor(
        spark, *_make_scratch_paths(spark, "health", "alerts")
    )
    with ExitStack() as stack:
        jobs, delivery_iters = {}, []
        for name, (
            job_type,
            table,
            timestamp_column,
            output_labels,
        ) in single_input_specs.items():
            backlog_df = table.load(spark, data_dir).filter(
                f"{timestamp_column} >= timestamp_micros({outage_start_micros})"
            )
            boundaries = [
                seq
                for seq in backlog_df.selectExpr("min(seq)").first()
                if seq is not None
            ]
            replay = stack.enter_context(
                LogReplay(spark, data_dir, [table], cuts=boundaries)
            )
            jobs[name] = job_type(
                spark,
                replay.inbox(table),
                *_make_scratch_paths(spark, *output_labels, "state"),
            )
            delivery_iters.append(replay.deliveries())
        replay = stack.enter_context(
            LogReplay(
                spark, data_dir, FEEDS, FeedIntake.position, cuts=[outage_start_micros]
            )
        )
        paths = [
            LOCATIONS.path(data_dir),
            *_make_scratch_paths(spark, "canonical", "quarantine", "levels", "state"),
        ]
        jobs["stream_feeds_to_levels"] = FeedsToLevels(
            spark, *map(replay.inbox, FEEDS), *paths
        )
        delivery_iters.append(replay.deliveries())

        for delivery_iter in delivery_iters:
            next(delivery_iter)
        for phase in ("stopped", "resumed"):
            run_concurrently(spark, *(job.run_available for job in jobs.values()))
            for delivery_iter in delivery_iters:
                next(delivery_iter, None)
            monitor.check(jobs, phase)
    return monitor.checks.read()


def stream_progress_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input row counts, throughput, lag, state size and alerts for each stock service batch."""
    *output_paths, progress_path = _make_scratch_paths(
        spark, "levels", "dead-letters", "state", "progress"
    )
    with LogReplay(spark, data_dir, [EVENT_MESSAGES]) as replay:
        service = StockService(spark, replay.inbox(EVENT_MESSAGES), *output_paths)
        with progress.recording(service, progress_path):
            service.run_through(replay.deliveries())
    return progress.report(spark, progress_path)


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every message routed to the dead-letter table, with its rejection reason."""
    output_paths = _make_scratch_paths(spark, "dead-letters", "state")
    return _run_replay_job(
        spark, data_dir, EVENT_MESSAGES, DeadLetterRouter, *output_paths
    ).result()


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return canonical events deduplicated by event ID, and log the number of duplicates dropped."""
    output_paths = _make_scratch_paths(spark, "canonical", "dead-letters", "state")
    job = _run_replay_job(
        spark, data_dir, EVENT_MESSAGES, IdempotentIntake, *output_paths
    )
    logger.info("%d repeated events were dropped", job.dropped_repeats())
    return job.result()


def stream_feeds_to_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published level per key after streaming the three raw feeds concurrently."""
    output_paths = _make_scratch_paths(
        spark, "canonical", "quarantine", "levels", "state"
    )
    with LogReplay(spark, data_dir, FEEDS, position=FeedIntake.position) as replay:
        job = FeedsToLevels(
            spark, *map(replay.inbox, FEEDS), LOCATIONS.path(data_dir), *output_paths
        )
        job.run_through(replay.deliveries())
    return job.result()


def stream_stock_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published level per key from the decoded log, using a stateful processor."""
    output_paths = _make_scratch_paths(spark, "levels", "rejects", "state")
    return _run_replay_job(
        spark,
        data_dir,
        INVENTORY_EVENTS,
        EventStockService,
        *output_paths,
        keeper="processor",
    ).result()


def stream_stock_levels_native(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest published level per key from the decoded log, using only built-in aggregations."""
    output_paths = _make_scratch_paths(spark, "levels", "rejects", "state")
    return _run_replay_job(
        spark,
        data_dir,
        INVENTORY_EVENTS,
        EventStockService,
        *output_paths,
        keeper="aggregate",
    ).result()


def stream_state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log, then read each key's level solely from the job's persisted state."""
    *output_paths, state_path = _make_scratch_paths(spark, "levels", "rejects", "state")
    _run_replay_job(
        spark, data_dir, INVENTORY_EVENTS, EventStockService, *output_paths, state_path
    )
    return saved_levels(spark, state_path)


def stream_recover_from_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stock levels after the service restores its state from the published log and consumes all events."""
    output_paths = _make_scratch_paths(spark, "levels", "rejects", "state")
    level_log_path = STOCK_LEVEL_LOG.path(data_dir)
    return _run_replay_job(
        spark,
        data_dir,
        INVENTORY_EVENTS,
        EventStockService,
        *output_paths,
        restore_from=level_log_path,
    ).result()


def stream_level_consumer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a subscriber's serving table after it consumes all published levels."""
    output_paths = _make_scratch_paths(spark, "serving", "quarantine", "state")
    return _run_replay_job(
        spark, data_dir, STOCK_LEVEL_LOG, LevelSubscriber, *output_paths
    ).result()


def stream_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count received, processed, rejected and late events per ingestion hour."""
    return _run_replay_job(
        spark,
        data_dir,
        INVENTORY_EVENTS,
        HourlyMetrics,
        *_make_scratch_paths(spark, "metrics", "state"),
    ).result()


def stream_sales_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate SKU sales in 24-hour windows sliding every 6 hours, and log how many had implausible timestamps."""
    job = _run_replay_job(
        spark,
        data_dir,
        INVENTORY_EVENTS,
        SalesWindows,
        *_make_scratch_paths(spark, "windows", "state"),
    )
    logger.info("%d sales were left out for their time", job.left_out())
    return job.result()


def stream_stockout_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each event that takes a key out of stock or brings it back in stock."""
    return _run_replay_job(
        spark,
        data_dir,
        INVENTORY_EVENTS,
        StockoutAlerts,
        *_make_scratch_paths(spark, "alerts", "state"),
    ).result()


def stream_sku_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each SKU's total sellable stock across its keys, updated incrementally per batch."""
    return _run_replay_job(
        spark,
        data_dir,
        INVENTORY_EVENTS,
        SkuAvailability,
        *_make_scratch_paths(spark, "totals", "state"),
    ).result()


def stream_reservation_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations that still held units one day after they were placed."""
    output_paths = _make_scratch_paths(spark, "releases", "state")
    return _run_replay_job(
        spark, data_dir, INVENTORY_EVENTS, ReservationTimeouts, *output_paths
    ).result()


def stream_transfer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match dispatches to their arrivals, including dispatches still unmatched after one week."""
    return _run_replay_job(
        spark,
        data_dir,
        INVENTORY_EVENTS,
        TransferMatching,
        *_make_scratch_paths(spark, "matches", "state"),
    ).result()


def _make_scratch_paths(spark: SparkSession, *labels: str) -> list[str]:
    return [make_scratch_path(spark, label) for label in labels]


def _run_replay_job(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    job_type: Callable[..., Job],
    *output_paths: str,
    **options: str,
) -> Job:
    """Create a job, replay the entire table through it and return the job."""
    with LogReplay(spark, data_dir, [table]) as replay:
        job = job_type(spark, replay.inbox(table), *output_paths, **options)
        job.run_through(replay.deliveries())
    return job
