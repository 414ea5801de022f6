"""Tests for stock history reports, using hand-computed results for a single key."""

import pytest

from shelfledger.operators import efficiency
from shelfledger.operators.event_log import EventLog
from shelfledger.sources.tables import STOCK_LOOKUPS
from tests.support import timestamp_at, make_event, make_df, rows


@pytest.fixture
def log(spark):
    """Return a log ending on day 8. On hand: 10 from day 0, 0 from day 2, 6 from day 4, 9 then immediately 7 on day 5."""
    steps = [
        ("RECEIPT", 10, 0),
        ("SALE", 12, 2),
        ("SALE", 1, 3),
        ("RECEIPT", 6, 4),
        ("RETURN", 3, 5),
        ("SALE", 2, 1),
        (None, 1, 8),
    ]
    events = [
        make_event(seq, event_type, units, ingest_ts=timestamp_at(days=day))
        for seq, (event_type, units, day) in enumerate(steps, 1)
    ]
    return EventLog(make_df(spark, events))


def test_turnover_uses_time_weighted_average_stock(log):
    avg_on_hand = (10 * 2 + 6 + 7 * 3) / 8

    assert rows(efficiency.compute_turnover(log.ledger(), log.now)) == [
        ("A:L", avg_on_hand, 6 / 8, 15, 15 / avg_on_hand)
    ]


def test_fifo_layers_consume_oldest_units_first(log):
    layers_df = efficiency.compute_fifo_layers(log.ledger(), log.groups, log.now)

    assert rows(layers_df, "seq", "added_units", "remaining_units", "age_days") == [
        (4, 6, 4, 4),
        (5, 3, 3, 3),
    ]
