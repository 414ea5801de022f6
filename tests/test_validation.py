"""Tests for event validation and reject reasons."""

from shelfledger.operators.validation import rejected, rekey_events, filter_valid_events
from tests.support import timestamp_at, make_event, make_df, rows


def test_reject_reason_is_first_failed_check(spark):
    invalid_fields = {
        "event_id": None,
        "sku": "",
        "location_id": " ",
        "event_type": "sale",
        "record_key": None,
    }
    events = [
        make_event(seq) | dict(list(invalid_fields.items())[seq:])
        for seq in range(len(invalid_fields) + 1)
    ]

    reasons = ["eventId", "sku", "locationId", "eventType", "key"]
    assert rows(rejected(make_df(spark, events)), "seq", "reject_reason") == list(
        enumerate(reasons)
    )
    assert rows(filter_valid_events(make_df(spark, events)), "seq") == [(5,)]


def test_blank_check_matches_whitespace_except_non_breaking_spaces(spark):
    code_points = range(1, 0x3100)
    events_df = make_df(
        spark,
        [make_event(code_point, sku=chr(code_point) * 2) for code_point in code_points],
    )

    non_blank_whitespace = {0x85, 0xA0, 0x2007, 0x202F}
    expected = [
        (code_point,)
        for code_point in code_points
        if chr(code_point).isspace() and code_point not in non_blank_whitespace
    ]
    assert rows(rejected(events_df), "seq") == expected


def test_applies_defaults_to_valid_events_only(spark):
    events_df = make_df(
        spark,
        [
            make_event(1, quantity=None, event_ts=None, sku=" a "),
            make_event(2, None, None, event_ts=None),
        ],
    )

    assert rows(
        filter_valid_events(events_df), "sku", "quantity_delta", "event_ts"
    ) == [(" a ", 0, timestamp_at(minutes=1))]
    assert rows(rejected(events_df), "quantity_delta", "event_ts") == [(None, None)]


def test_rekeying_accepts_missing_and_mismatched_keys(spark):
    events_df = make_df(
        spark,
        [
            make_event(1, record_key=None),
            make_event(2, record_key="other"),
            make_event(3, sku=None),
        ],
    )

    assert rows(rekey_events(events_df), "seq", "record_key", "sent_key") == [
        (1, "A:L", None),
        (2, "A:L", "other"),
    ]
