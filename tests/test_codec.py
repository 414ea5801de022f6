"""Tests for JSON encoding and decoding. The malformed payloads are synthetic."""

import json
from datetime import datetime
from decimal import Decimal

from shelfledger.domain import EVENT_BODY_SCHEMA, LEVEL_SCHEMA
from shelfledger.operators import codec
from shelfledger.operators.fold import with_derived_quantities
from shelfledger.operators.validation import filter_valid_events
from shelfledger.plans.stock import encoded_stock_levels
from shelfledger.sources.tables import EVENT_MESSAGES, INVENTORY_EVENTS, STOCK_SNAPSHOT
from tests.support import START, assert_matches_reference_sql, make_df, rows

UNREADABLE = object()


def assert_decodes_to(spark, column, expected_by_payload):
    payloads = list(expected_by_payload)
    messages = [
        {"seq": seq, "payload": payload, "ingest_ts": START}
        for seq, payload in enumerate(payloads)
    ]
    decoded_rows = rows(
        codec.decode_events(make_df(spark, messages, EVENT_MESSAGES)),
        "seq",
        "status",
        column,
    )
    actual_by_payload = {
        payloads[seq]: value if status == "ok" else UNREADABLE
        for seq, status, value in decoded_rows
    }
    assert actual_by_payload == expected_by_payload
    assert all(value is None for _, status, value in decoded_rows if status != "ok")


def make_property_cases(property_name, expected_by_text):
    return {
        f'{{"{property_name}" : {text}}}': expected
        for text, expected in expected_by_text.items()
    }


def test_decodes_quantities(spark):
    cases = {
        "3.7": 3,
        "-3.7": -3,
        '"5"': 5,
        "1e3": 1000,
        "25E-1": 2,
        "1e-400": 0,
        "0e400": 0,
        "null": 0,
        "0.99999999999999999999": 0,
        "9007199254740993.5": 9007199254740993,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e19",
                '"3 pcs"',
                '""',
                '" 5"',
                "true",
                "[2]",
                "NaN",
            ],
            UNREADABLE,
        ),
    }
    assert_decodes_to(
        spark, "quantity_delta", make_property_cases("quantityDelta", cases) | {"{}": 0}
    )


def test_preserves_number_formatting_in_nested_values(spark):
    nested_values = [
        '{"a":1.10,"b":12345678901234567890.5}',
        '[1e3,-0.50,{"c":"7 \\" 8.0"},null]',
    ]
    duplicate_key_case = {'{"reason":"[first]","reason":"[last 1.0]"}': "[last 1.0]"}

    assert_decodes_to(
        spark,
        "reason",
        make_property_cases("reason", {text: text for text in nested_values})
        | duplicate_key_case,
    )


def test_decodes_timestamps(spark):
    invalid_values = [
        '"2025-02-30T10:00:00Z"',
        '"2025-03-21 08:15:00"',
        '"2025-03-21T08:15:00"',
        "253402300800",
        "false",
    ]
    cases = {
        '"2025-03-09T02:30:00Z"': datetime(2025, 3, 9, 2, 30),
        '"2025-03-09T02:30:00.123456789-03:30"': datetime(2025, 3, 9, 6, 0, 0, 123456),
        "1704067200.999999999": datetime(2024, 1, 1, 0, 0, 0, 999999),
        '"1704067200.5"': datetime(2024, 1, 1, 0, 0, 0, 500000),
        "2024": datetime(1970, 1, 1, 0, 33, 44),
        "-0.25": datetime(1969, 12, 31, 23, 59, 59, 750000),
        "null": START,
        **dict.fromkeys(invalid_values, UNREADABLE),
    }
    assert_decodes_to(spark, "event_ts", make_property_cases("timestamp", cases))


def test_preserves_string_fields_verbatim(spark):
    cases = {
        r'" aä\n"': " aä\n",
        r'"says \"x\": 1.5"': 'says "x": 1.5',
        '"[not a list"': "[not a list",
        "77": "77",
        "1.50": "1.50",
        "true": "true",
        '{"a":1.5}': '{"a":1.5}',
        "null": None,
    }
    assert_decodes_to(
        spark,
        "sku",
        make_property_cases("sku", cases) | {'{"SKU":"a","meta":{"sku":"b"}}': None},
    )


def test_payload_must_be_single_valid_json_object(spark):
    malformed = [
        "",
        " ",
        "null",
        "[]",
        '[{"sku":"A"}]',
        '{"sku":"A"',
        "{'sku':'A'}",
        '{"sku":"A",}',
        '{"sku":"A"}x',
    ]
    malformed += [
        '{"sku":"A"},{"sku":"B"}',
        '{"sku":"A"},{}]}',
        '{"sku":"line\nbreak"}',
        '{"quantityDelta":01}',
    ]
    assert_decodes_to(
        spark, "sku", dict.fromkeys(malformed, UNREADABLE) | {' {"sku":\n"A"}\n': "A"}
    )


def test_encoded_level_includes_all_properties_zeros_and_exact_timestamp(spark):
    level = {
        "sku": 'q"\x01',
        "location_id": "ü",
        "on_hand": 2,
        "reserved": 0,
        "in_transit": 3,
        "version": 2**40,
    }
    snapshot_df = make_df(
        spark,
        [level | {"last_updated": datetime(1969, 12, 31, 23, 59, 59, 999999)}],
        STOCK_SNAPSHOT,
    )

    [(payload,)] = rows(
        codec.encode_levels(with_derived_quantities(snapshot_df)), "payload"
    )
    assert json.loads(payload, parse_float=Decimal) == {
        "sku": 'q"\x01',
        "locationId": "ü",
        "onHand": 2,
        "reserved": 0,
        "inTransit": 3,
        "lastUpdated": Decimal("-0.000001"),
        "version": 2**40,
        "availableToSell": 2,
        "totalQuantity": 5,
    }


def test_levels_round_trip(spark, awkward_dir):
    decoded_df = codec.decode_levels(encoded_stock_levels(spark, awkward_dir))

    assert_matches_reference_sql(
        decoded_df.select(*LEVEL_SCHEMA), "stock_levels", awkward_dir
    )


def test_events_round_trip(spark, awkward_dir):
    events_df = filter_valid_events(INVENTORY_EVENTS.load(spark, awkward_dir))
    decoded_df = codec.decode_events(codec.encode_events(events_df))

    assert rows(decoded_df, "seq", *EVENT_BODY_SCHEMA) == rows(
        events_df, "seq", *EVENT_BODY_SCHEMA
    )
