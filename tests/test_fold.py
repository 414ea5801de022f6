"""Tests for applying inventory events to stock levels."""

from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import ArithmeticException

from shelfledger.domain import COUNTERS, EVENT_TYPES, LEVEL_SCHEMA
from shelfledger.operators import fold
from shelfledger.operators.dedup import deduplicate_events
from shelfledger.operators.running import OrderedGroups
from shelfledger.sources.tables import STOCK_SNAPSHOT
from tests.support import timestamp_at, compute_next_counters, make_event, make_df, rows

# Events in arrival order, each with the expected counters after it is applied. Computed by hand.
SCENARIOS = {
    "an ordinary life": [
        ("RECEIPT", 100, (100, 0, 0)),
        ("SALE", -30, (70, 0, 0)),
        ("RESERVATION", 20, (50, 20, 0)),
        ("FULFILLMENT", 20, (50, 0, 0)),
        ("RETURN", 5, (55, 0, 0)),
    ],
    "a sale from an empty shelf is forgotten": [
        ("SALE", -10, (0, 0, 0)),
        ("RECEIPT", 5, (5, 0, 0)),
    ],
    "only a reversed arrival raises in-transit": [
        ("TRANSFER_IN", 10, (10, 0, 0)),
        ("TRANSFER_IN", -4, (6, 0, 4)),
        ("TRANSFER_IN", 3, (9, 0, 1)),
    ],
    "a release without a reservation makes stock": [("RELEASE", 5, (5, 0, 0))],
    "an oversized reservation is held in full": [
        ("RECEIPT", 3, (3, 0, 0)),
        ("RESERVATION", 8, (0, 8, 0)),
        ("RELEASE", 8, (8, 0, 0)),
    ],
    "a return keeps its sign": [("RECEIPT", 2, (2, 0, 0)), ("RETURN", -3, (0, 0, 0))],
    "sales and dispatches ignore their sign": [
        ("RECEIPT", 20, (20, 0, 0)),
        ("SALE", 5, (15, 0, 0)),
        ("SALE", -5, (10, 0, 0)),
        ("TRANSFER_OUT", 4, (6, 0, 0)),
        ("TRANSFER_OUT", -4, (2, 0, 0)),
    ],
    "fulfilment touches only reserved": [
        ("RECEIPT", 10, (10, 0, 0)),
        ("RESERVATION", 4, (6, 4, 0)),
        ("FULFILLMENT", 10, (6, 0, 0)),
    ],
}


def test_scenarios_produce_expected_counters(spark):
    steps = [
        (scenario, *step)
        for scenario, scenario_steps in SCENARIOS.items()
        for step in scenario_steps
    ]
    events_df = make_df(
        spark,
        [
            make_event(seq, event_type, units, sku=scenario)
            for seq, (scenario, event_type, units, _) in enumerate(steps)
        ],
    )

    assert rows(fold.ledger(events_df), "seq", *COUNTERS) == [
        (seq, *step[-1]) for seq, step in enumerate(steps)
    ]
    expected_levels = sorted(
        (scenario, *scenario_steps[-1][-1])
        for scenario, scenario_steps in SCENARIOS.items()
    )
    assert rows(fold.stock_levels(events_df), "sku", *COUNTERS) == expected_levels


def test_advance_levels_handles_every_event_type_and_sign(spark):
    cases = {
        f"{event_type}{units}": (event_type, units)
        for event_type, units in product(EVENT_TYPES, (3, -3))
    }
    stored_level = {
        "sku": "old",
        "on_hand": 10,
        "reserved": 20,
        "in_transit": 30,
        "version": 2**40,
    }
    opening_df = make_df(
        spark, [{"record_key": key, **stored_level} for key in cases], STOCK_SNAPSHOT
    )
    events_df = make_df(
        spark,
        [
            make_event(seq, *case, record_key=key)
            for seq, (key, case) in enumerate(cases.items())
        ],
    )

    expected = sorted(
        (key, "old", *compute_next_counters((10, 20, 30), *case), 2**40 + 1)
        for key, case in cases.items()
    )
    updated_df = fold.advance_levels(opening_df, fold.summarize_events(events_df))
    assert rows(updated_df, "record_key", "sku", *COUNTERS, "version") == expected


def test_level_takes_identifiers_from_first_event_and_timestamp_from_last(spark):
    first_event = make_event(1, "TRANSFER_IN", -4, event_ts=timestamp_at(hours=12))
    late_event = make_event(
        2,
        "ADJUSTMENT",
        0,
        record_key="A:L",
        sku="B",
        location_id="M",
        event_ts=timestamp_at(hours=11),
    )

    assert rows(fold.stock_levels(make_df(spark, [late_event, first_event]))) == [
        ("A:L", "A", "L", 0, 0, 4, timestamp_at(hours=11), 2, 0, 4)
    ]


def test_levels_depend_on_arrival_order(spark):
    sale_first = [make_event(1, "SALE", 10), make_event(2, "RECEIPT", 5)]
    sale_last = [
        make_event(3, "RECEIPT", 5, sku="B"),
        make_event(4, "SALE", 10, sku="B"),
    ]

    assert rows(
        fold.stock_levels(make_df(spark, sale_first + sale_last)), "sku", "on_hand"
    ) == [("A", 5), ("B", 0)]


def test_duplicate_event_id_is_applied_unless_deduplicated(spark):
    events_df = make_df(
        spark,
        [
            make_event(1, quantity=5, event_id="same"),
            make_event(2, quantity=7, event_id="same"),
        ],
    )

    assert rows(fold.stock_levels(events_df), "on_hand", "version") == [(12, 2)]
    assert rows(
        fold.stock_levels(deduplicate_events(events_df, fold.INPUT_COLUMNS)),
        "on_hand",
        "version",
    ) == [(5, 1)]


def test_counter_overflow_raises(spark):
    with pytest.raises(ArithmeticException):
        fold.stock_levels(
            make_df(
                spark, [make_event(1, quantity=2**62), make_event(2, quantity=2**62)]
            )
        ).collect()


def test_levels_handle_sales_exceeding_bigint_range(spark):
    events_df = make_df(
        spark,
        [
            *(make_event(seq, "SALE", -(2**63)) for seq in range(4)),
            make_event(4, quantity=2**63 - 1),
        ],
    )
    levels_df = fold.stock_levels(events_df, OrderedGroups(events_df, slice_rows=2))

    assert dict(levels_df.dtypes) == LEVEL_SCHEMA
    assert rows(levels_df, "on_hand", "version") == [(2**63 - 1, 5)]


@pytest.mark.parametrize("slice_rows", [1, 1000])
def test_ledger_and_incremental_levels_handle_large_sales_without_overflow(
    spark, slice_rows
):
    events_df = make_df(
        spark,
        [
            make_event(1, "SALE", 5 * 10**18),
            make_event(2, "SALE", 5 * 10**18),
            make_event(3, quantity=5),
        ],
    )
    groups = OrderedGroups(events_df, slice_rows=slice_rows)
    opening_df = fold.stock_levels(make_df(spark, [make_event(0, quantity=9)]))

    assert rows(fold.ledger(events_df, groups), "seq", "on_hand") == [
        (1, 0),
        (2, 0),
        (3, 5),
    ]
    assert rows(
        fold.advance_levels(opening_df, fold.summarize_events(events_df, groups)),
        "on_hand",
        "version",
    ) == [(5, 4)]


@settings(max_examples=6, deadline=None, derandomize=True, database=None)
@given(
    steps=st.lists(
        st.tuples(
            st.sampled_from("AAAB"), st.sampled_from(EVENT_TYPES), st.integers(-9, 9)
        ),
        min_size=60,
    ),
    slice_rows=st.integers(1, 20),
    pause=st.integers(0, 60),
)
def test_matches_sequential_reference_for_any_slice_size_and_resume_point(
    spark, steps, slice_rows, pause
):
    expected_counters, expected_ledger = {}, []
    for seq, (sku, event_type, units) in enumerate(steps):
        expected_counters[sku] = compute_next_counters(
            expected_counters.get(sku, (0, 0, 0)), event_type, units
        )
        expected_ledger.append((seq, *expected_counters[sku]))
    events_df = make_df(
        spark,
        [
            make_event(seq, event_type, units, sku=sku)
            for seq, (sku, event_type, units) in enumerate(steps)
        ],
    )
    groups = OrderedGroups(events_df, slice_rows=slice_rows)

    assert groups.is_sliced
    assert rows(fold.ledger(events_df, groups), "seq", *COUNTERS) == expected_ledger
    opening_df = fold.stock_levels(events_df.filter(events_df.seq < pause), groups)
    updated_df = fold.advance_levels(
        opening_df,
        fold.summarize_events(events_df.filter(events_df.seq >= pause), groups),
    )
    actual_counters = {
        sku: tuple(values)
        for df in (opening_df, updated_df)
        for sku, *values in rows(df, "sku", *COUNTERS)
    }
    assert actual_counters == expected_counters
