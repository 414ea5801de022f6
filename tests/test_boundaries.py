"""Boundary condition tests for queries on small inputs. All expected rows are computed by hand."""

from datetime import date, datetime

import pytest

from shelfledger.plans import get_query_catalogue
from shelfledger.sources.tables import ALL_TABLES
from tests.support import timestamp_at, make_event, rows, write

QUERIES = get_query_catalogue()
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)
MICROS_PER_MINUTE = 60_000_000


@pytest.fixture
def given(spark, tmp_path):
    def write_tables(*events, **other_tables):
        for table in ALL_TABLES:
            write(
                table.path(tmp_path),
                {"inventory_events": events, **other_tables}.get(table.name, []),
                table,
            )
        return lambda query_name, *columns: rows(
            QUERIES[query_name](spark, str(tmp_path)), *columns
        )

    return write_tables


def test_sales_overflowing_int64_clamp_stock_to_zero(given):
    run_query = given(
        make_event(1, "SALE", 5 * 10**18),
        make_event(2, "SALE", 5 * 10**18),
        make_event(3, quantity=5),
    )

    assert (
        run_query("stock_levels", "on_hand")
        == run_query("resume_from_state", "on_hand")
        == [(5,)]
    )
    assert run_query("stock_history", "seq", "on_hand") == [(1, 0), (2, 0), (3, 5)]


def test_counts_group_null_sources_separately_and_exclude_rejected_events(given):
    null_source = {"source_system": None}
    run_query = given(
        make_event(1, "SALE", 3, **null_source),
        make_event(2, None, sku="", **null_source),
        make_event(3, "SALE", None, event_ts=None),
    )

    assert [row for row in run_query("events_processed_by_type") if row[1]] == [
        ("SALE", 2, 3, 1)
    ]
    assert run_query("dlq_reason_counts") == [(MONDAY, None, "sku", 1, 2, 0.5, 2)]
    assert run_query("source_conformance") == [
        (None, "SALE", False, 1, 0, 0, 0, 1, 1),
        ("WMS", "SALE", False, 1, 1, 0, 1, 0, 1),
    ]


def test_keys_are_case_sensitive_and_ties_break_by_code_point(given):
    run_query = given(
        make_event(1),
        make_event(2, record_key="a:L"),
        make_event(3, log_partition=1),
        make_event(4, record_key=None),
    )

    assert run_query("key_mismatches") == [(2, "e2", "a:L", "A:L", "A", "L", True)]
    assert run_query("partition_load") == [
        (0, 3, 1, 2, "A:L", 1, 0, 0.75),
        (1, 1, 0, 1, "A:L", 1, 1, 0.25),
    ]
    assert run_query(
        "rekeyed_stock_levels", "record_key", "on_hand", "rekeyed_events"
    ) == [("A:L", 4, 2)]


def test_ingestion_gap_of_exactly_twelve_hours_is_not_reported(given):
    gap_end_ts = timestamp_at(hours=24, microseconds=1)
    run_query = given(
        make_event(1, ingest_ts=timestamp_at()),
        make_event(2, ingest_ts=timestamp_at(hours=12)),
        make_event(3, ingest_ts=gap_end_ts),
    )

    assert run_query("source_silences") == [
        ("WMS", "L", timestamp_at(hours=12), gap_end_ts, 720 * MICROS_PER_MINUTE + 1)
    ]


def test_outflow_excludes_sale_exactly_28_days_ago(given):
    run_query = given(
        make_event(0, "SALE", 50),
        make_event(1, quantity=5),
        make_event(2, "SALE", 4, ingest_ts=timestamp_at(days=28)),
    )

    assert run_query("days_of_cover") == [("A:L", 1, 4, 7.0, "ok")]


def test_pre_epoch_event_is_late_and_has_no_record_time(given):
    pre_epoch_ts = datetime(1969, 12, 31, 23, 59)
    same_order = {"correlation_id": "o"}
    at_epoch = {"event_ts": datetime(1970, 1, 1)}
    run_query = given(
        make_event(1, quantity=5, **at_epoch, **same_order),
        make_event(2, **at_epoch),
        make_event(3, "SALE", 4, event_ts=pre_epoch_ts, **same_order),
    )

    assert run_query("record_time", "seq", "record_ms", "key_time_ms") == [
        (1, 0, 0),
        (2, 0, 0),
    ]
    assert run_query("late_events", "seq", "previous_seq", "behind_micros") == [
        (3, 2, MICROS_PER_MINUTE)
    ]
    assert run_query("correlation_trace", "step", "trace_length", "gap_micros") == [
        (1, 2, None),
        (2, 2, -MICROS_PER_MINUTE),
    ]
    assert run_query("event_time_drift") == [("A:L", 6, 0, 0, -4, 0, 0, 3)]


def test_key_written_after_tombstone_starts_with_fresh_state(given):
    payloads = [
        '{"version":4}',
        "broken",
        '{"version":7}',
        '{"version":7}',
        None,
        '{"version":1,"onHand":3}',
    ]
    log_records = [
        {"seq": seq, "record_key": "k", "payload": payload}
        for seq, payload in enumerate(payloads)
    ]
    snapshot_record = {
        "record_key": "k",
        "on_hand": 5,
        "reserved": 0,
        "in_transit": 0,
        "version": 4,
    }
    run_query = given(
        stock_level_log=[*log_records, {"seq": 9, "record_key": "gone"}],
        stock_snapshot=[snapshot_record],
    )

    assert run_query("compacted_latest", "record_key", "seq") == [("k", 5)]
    assert run_query("snapshot_drift") == [("k", "ahead", 4, 1, -2)]
    assert run_query("level_log_audit") == [
        ("gone", 1, 1, 0, 0, 0, 0, 0),
        ("k", 6, 1, 1, 1, 0, 0, 2),
    ]


def test_stock_views_handle_known_and_unknown_locations(given):
    lookup_requests = [("L", 2), ("L", 3), (None, None)]
    run_query = given(
        make_event(1, quantity=2, location_id="k"),
        make_event(2, quantity=2),
        locations=[{"location_id": "L", "site_no": 1, "channel": "store"}],
        stock_lookups=[
            dict(lookup_id=i, sku="A", location_id=location_id, wanted_qty=qty)
            for i, (location_id, qty) in enumerate(lookup_requests)
        ],
    )

    assert run_query("stock_lookup", "lookup_id", "version", "can_fill") == [
        (0, 1, True),
        (1, 1, False),
        (2, None, False),
    ]
    assert run_query("channel_availability") == [("A", 0, 2, 0, 2, 0, 4, 0, "L")]
    expected_subtotals = [
        (grain, channel, 2)
        for grain in ("channel", "location", "region")
        for channel in (None, "store")
    ]
    assert run_query("stock_rollup", "grain", "channel", "on_hand") == [
        *expected_subtotals,
        ("total", None, 4),
    ]


def test_duplicate_event_id_counts_once_in_deduplicating_queries(given):
    adjustments = [
        (5, "e0", " Found "),
        (2, "e0", "found"),
        (-1, "e2", "FOUND"),
        (0, "e3", "\t"),
    ]
    run_query = given(
        *(
            make_event(seq, "ADJUSTMENT", qty, event_id=event_id, reason=reason)
            for seq, (qty, event_id, reason) in enumerate(adjustments)
        )
    )

    assert run_query("repeated_event_ids") == [
        ("e0", 2, 2, True, 0, 1, MICROS_PER_MINUTE)
    ]
    assert run_query(
        "idempotent_stock_levels", "on_hand", "dropped_events", "on_hand_drift"
    ) == [(4, 1, 2)]
    assert run_query("adjustments_by_reason") == [
        ("L", None, 1, 0, 0, 0),
        ("L", "found", 2, 1, 5, 0),
    ]


def test_interval_start_is_inclusive_and_zero_stock_is_not_a_shortfall(given):
    run_query = given(
        make_event(0, quantity=3),
        make_event(9, "SALE", 3),
        make_event(10, "RESERVATION", 2),
        make_event(1440, quantity=4),
    )

    intervals = run_query("stock_changelog_batches", "interval_start", "events")
    assert intervals == [
        (timestamp_at(), 2),
        (timestamp_at(minutes=10), 1),
        (timestamp_at(days=1), 1),
    ]
    assert run_query("clamped_events") == [(10, "A:L", "RESERVATION", 0, 0, 2, 0)]
    assert run_query("daily_fold_summaries") == [
        ("A:L", MONDAY, 3, -2, 0, 2, 2, 0, 0),
        ("A:L", TUESDAY, 1, 4, 4, 0, 0, 0, 0),
    ]


def test_transfers_and_orders_are_reconciled_per_correlation_id(given):
    events_by_seq = {
        1: ("TRANSFER_OUT", 5, "a"),
        2: ("TRANSFER_IN", 9, "b"),
        1440: ("TRANSFER_IN", 3, "a"),
    }
    events_by_seq |= {
        3: ("RELEASE", 1, "a"),
        4: ("RESERVATION", 2, "a"),
        5: ("FULFILLMENT", 1, "a"),
        6: ("RELEASE", 1, "b"),
    }
    run_query = given(
        *(
            make_event(seq, event_type, qty, correlation_id=correlation_id)
            for seq, (event_type, qty, correlation_id) in events_by_seq.items()
        )
    )

    assert run_query("transfer_reconciliation", "sent", "received", "status") == [
        (0, 9, "no_dispatch"),
        (5, 3, "short"),
    ]
    assert run_query("goods_in_transit") == [("A", MONDAY, 5, 1), ("A", TUESDAY, 2, 1)]
    assert run_query("reservation_outcomes", "correlation_id", "outcome") == [
        ("a", "mixed"),
        ("b", "orphan"),
    ]
