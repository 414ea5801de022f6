"""Tests for traversing paths and cycles in the transfer graph."""

from itertools import count

from shelfledger.operators import network
from shelfledger.operators.fold import stock_levels
from tests.support import timestamp_at, make_event, make_df, rows


def make_transfer_events(*routes):
    """Return a dispatch and an arrival event for each (origin, destination, dispatch hour, arrival hour)."""
    seqs = count(100)
    return [
        make_event(
            next(seqs),
            event_type,
            location_id=location,
            correlation_id=str(transfer_id),
            event_ts=timestamp_at(hours=hour),
        )
        for transfer_id, (
            origin,
            destination,
            dispatch_hour,
            arrival_hour,
        ) in enumerate(routes)
        for event_type, location, hour in [
            ("TRANSFER_OUT", origin, dispatch_hour),
            ("TRANSFER_IN", destination, arrival_hour),
        ]
    ]


def test_long_cycle_is_fully_traversed(spark):
    cycle = [f"p{i}" for i in range(9)]
    routes = [
        (origin, destination, 0, 0)
        for origin, destination in zip(cycle, cycle[1:] + cycle[:1], strict=True)
    ]
    events_df = make_df(
        spark,
        [
            make_event(1, quantity=5, location_id="p3"),
            *make_transfer_events(*routes, ("alone", "alone", 0, 0)),
        ],
    )

    expected_hops = [
        (location, (i - 3) % len(cycle), "p3") for i, location in enumerate(cycle)
    ]
    actual_hops = rows(
        network.compute_hops_from_supply(events_df),
        "location_id",
        "hops",
        "source_location_id",
    )
    assert actual_hops == [("alone", None, None), *expected_hops]
    pools = rows(
        network.find_stock_pools(events_df, stock_levels(events_df)),
        "location_id",
        "pool_id",
        "pool_size",
    )
    assert pools == [
        ("alone", "alone", 1),
        *((location, "p0", 9) for location in cycle),
    ]


def test_recall_ignores_transfers_dispatched_before_exposure(spark):
    routes = [
        ("w", "a", 1, 9),
        ("w", "b", 2, 3),
        ("b", "a", 3, 4),
        ("a", "c", 5, 6),
        ("b", "too early", 2, 8),
    ]
    sales = [
        make_event(hour, "SALE", -2, location_id="c", event_ts=timestamp_at(hours=hour))
        for hour in (5, 6, 7)
    ]
    events_df = make_df(
        spark,
        [
            make_event(1, location_id="w", event_ts=timestamp_at(hours=1)),
            *make_transfer_events(*routes),
            *sales,
        ],
    )

    assert rows(
        network.trace_recall_exposure(events_df),
        "location_id",
        "exposed_ts",
        "is_origin",
        "units_sold_since",
    ) == [
        ("a", timestamp_at(hours=4), False, 0),
        ("b", timestamp_at(hours=3), False, 0),
        ("c", timestamp_at(hours=6), False, 4),
        ("w", timestamp_at(hours=1), True, 0),
    ]
