"""Generate small random tables with the edge cases their schemas allow. All data is synthetic.

Values have low cardinality, so IDs, keys and timestamps collide frequently. The data is skewed toward one
key, one event ID and one correlation ID, and ingestion timestamps can be out of order by days.
"""

import json
from datetime import datetime, timedelta
from pathlib import Path
from random import Random
from typing import Any

from shelfledger.domain import EVENT_TYPES
from shelfledger.operators.codec import EVENT_PROPERTIES
from shelfledger.sources import tables
from tests.support import Record, timestamp_at, write

SKUS = ["A", "A", "A", "B", "a", "C:1", "Ü\U0001f4e6", " "]
LOCATION_IDS = [
    "ONLINE",
    "ONLINE",
    "ONLINE",
    "w1",
    "w2",
    "s1",
    "s2",
    "s3",
    "unlisted",
    "～",
    "\U0001f3ec",
]
BLANKS = [None, "", " ", "\t\n", " 　", "\x1c"]
LOCATIONS = [
    ("ONLINE", 0, "online", None),
    ("w1", 1, "warehouse", "Süd"),
    ("w2", 2, "warehouse", "Nord"),
    ("s1", 3, "store", "Nord"),
    ("s2", 4, "store", None),
    ("s3", 5, None, None),
    ("～", 6, "kiosk", "Nord"),
    ("idle", 7, "store", "Süd"),
]
# Deliberately corrupted payloads.
MALFORMED_JSON = [
    "",
    "null",
    "[]",
    "7",
    '{"sku":',
    "{'sku':'A'}",
    '{"sku":"A"} {}',
    '[{"sku":"A"}]',
    '{"sku":"A",}',
]


class RandomValueGenerator(Random):
    """Generates random column values for the test tables."""

    def spoiled(self, value: Any, edge_cases: list, probability: float = 0.05) -> Any:
        return self.choice(edge_cases) if self.random() < probability else value

    def sku(self) -> str | None:
        return self.spoiled(self.choice(SKUS), BLANKS)

    def place(self) -> str | None:
        return self.spoiled(self.choice(LOCATION_IDS), BLANKS)

    def quantity(self) -> int | None:
        return self.spoiled(
            self.randint(-3, 9),
            [None, None, 0, 4_006_381_333_931, -4_006_381_333_931],
            0.02,
        )

    def arrival(self, progress: float) -> datetime:
        """Return a timestamp within five weeks, aligned to six-hour intervals to hit range boundaries exactly."""
        return timestamp_at(
            hours=6 * (int(progress * 140) - self.spoiled(0, [1, 4, 30, 70], 0.15))
        )


def write_tables(output_dir: Path, seed: int, size: int = 1500) -> None:
    """Write all input tables, with ``size`` rows in the event log."""
    rng = RandomValueGenerator(seed)

    def generate_rows(row_factory, count: int = size // 5) -> list[Record]:
        return [row_factory(rng, number, number / count) for number in range(count)]

    def with_duplicates(records: list[Record]) -> list[Record]:
        return (
            records
            + records[:1] * (len(records) // 3)
            + rng.sample(records, len(records) // 10)
        )

    levels_by_key = {
        row["record_key"]: row
        for row in generate_rows(_generate_stored_level, size // 30)
    }
    discontinued = [
        row | {"record_key": f"discontinued {key}"}
        for key, row in levels_by_key.items()
        if row["reserved"]
    ]
    rows_by_table = {
        tables.INVENTORY_EVENTS.name: generate_rows(_generate_event, size),
        tables.EVENT_MESSAGES.name: generate_rows(_generate_message, size // 2),
        tables.WAREHOUSE_FEED.name: with_duplicates(generate_rows(_generate_movement)),
        tables.STORE_FEED.name: with_duplicates(generate_rows(_generate_ticket)),
        tables.ECOMMERCE_FEED.name: generate_rows(_generate_notification),
        tables.STOCK_SNAPSHOT.name: [*levels_by_key.values(), *discontinued],
        tables.STOCK_LEVEL_LOG.name: generate_rows(_generate_published_level),
        tables.STOCK_LOOKUPS.name: generate_rows(_generate_stock_request),
        tables.STOCK_COUNTS.name: with_duplicates(generate_rows(_count)),
        tables.LOCATIONS.name: [
            dict(zip(tables.LOCATIONS.schema, row, strict=True)) for row in LOCATIONS
        ],
    }
    for table in tables.ALL_TABLES:
        rng.shuffle(rows_by_table[table.name])
        write(table.path(output_dir), rows_by_table[table.name], table)


def _generate_event(dice: RandomValueGenerator, number: int, progress: float) -> Record:
    sku = dice.sku()
    location_id = dice.place()
    ingest_ts = dice.arrival(progress)
    correlation_id = f"c{number // 40 + dice.randint(0, 3)}"
    edge_case_times = [
        None,
        datetime(1969, 12, 31, 23, 59, 59, 999_999),
        datetime(1500, 1, 1),
        datetime(2400, 1, 1),
    ]
    return {
        "seq": number * 1000 + dice.randrange(1000) - 5000,
        "log_partition": dice.randrange(3),
        "record_key": dice.spoiled(
            f"{sku or 'A'}:{location_id or 'w1'}",
            [None, "", ":", "A:ONLINE", "A:ONLINE"],
            0.25,
        ),
        "event_id": dice.spoiled(
            f"e{number}",
            [dice.choice(BLANKS), "hot", "hot", f"e{dice.randint(0, number)}"],
            0.3,
        ),
        "event_type": dice.spoiled(
            dice.choice(EVENT_TYPES), [None, "sale", " Receipt ", "THEFT", "ſale"]
        ),
        "sku": sku,
        "location_id": location_id,
        "quantity_delta": dice.quantity(),
        "source_system": dice.choice(["WMS", "POS", "ECOMMERCE", "pos", None]),
        "event_ts": dice.spoiled(
            ingest_ts - timedelta(hours=dice.choice([-2, -1, 0, 0, 1, 2, 48, 49])),
            edge_case_times,
        ),
        "correlation_id": dice.spoiled(
            correlation_id, [dice.choice(BLANKS), "hot", "hot"], 0.3
        ),
        "user_id": dice.choice(["u1", "u2", "U1", "", None]),
        "reason": dice.choice(
            [
                None,
                " ",
                "Damaged",
                " damaged ",
                "BESCHÄDIGT",
                "\tdamaged",
                'a "b": 1.5\\',
            ]
        ),
        "ingest_ts": ingest_ts,
    }


def _generate_time_value(dice: RandomValueGenerator, ts: datetime | None) -> Any:
    if ts is None:
        return None
    seconds = (ts - datetime(1970, 1, 1)) // timedelta(seconds=1)
    encodings = [
        f"{ts.isoformat()}Z",
        f"{ts.isoformat()}-03:30",
        seconds,
        seconds + 0.25,
        f"{seconds}.123456789",
    ]
    return dice.spoiled(
        dice.choice(encodings),
        ["yesterday", "2025-02-30T10:00:00Z", ts.isoformat(), 10**13, True],
    )


def _generate_payload(dice: RandomValueGenerator, properties: Record) -> str:
    fields = {name: value for name, value in properties.items() if dice.random() > 0.02}
    text = json.dumps(
        fields | {"meta": {"sku": 1.5}},
        ensure_ascii=dice.random() < 0.5,
        indent=dice.choice([None, 1]),
    )
    return dice.spoiled(text, MALFORMED_JSON)


def _generate_message(
    dice: RandomValueGenerator, number: int, progress: float
) -> Record:
    row = _generate_event(dice, number, progress)
    row["event_ts"] = _generate_time_value(dice, row["event_ts"])
    row["quantity_delta"] = dice.spoiled(
        row["quantity_delta"], ["5", -3.7, 1e16, "many", 10**19, [2]], 0.15
    )
    row["user_id"] = dice.spoiled(row["user_id"], [77, False, [1, "x"]])
    payload = _generate_payload(
        dice, {name: row[column] for column, name in EVENT_PROPERTIES.items()}
    )
    return row | {"payload": dice.spoiled(payload, [None], 0.02)}


def _generate_movement(
    dice: RandomValueGenerator, number: int, progress: float
) -> Record:
    return {
        "movement_id": number,
        "site_no": dice.choice([0, 1, 1, 2, 99, None]),
        "movement_code": dice.choice(["GR", "GR", "TI", "TO", "AJ", "gr", None]),
        "item_code": dice.spoiled(dice.sku(), [" a ", "ß-ü", "\tb"], 0.2),
        "packs": dice.quantity(),
        "pack_size": dice.choice([None, 0, 1, 6]),
        "moved_at": dice.choice(
            [
                "20250309023000",
                "20250230000000",
                "2025030902300",
                "20250309240000",
                "x",
                None,
            ]
        ),
        "document_no": f"d{number // 3}",
        "received_ts": dice.arrival(progress),
    }


def _generate_ticket_line(dice: RandomValueGenerator) -> Record | None:
    return dice.spoiled({"sku": dice.sku(), "units": dice.quantity()}, [None])


def _generate_ticket(
    dice: RandomValueGenerator, number: int, progress: float
) -> Record:
    return {
        "ticket_id": number,
        "site_no": dice.choice([0, 1, 3, 4, 99, None]),
        "ticket_kind": dice.choice(["sale", "sale", "return", "Sale", "void", None]),
        "sold_ts": dice.spoiled(dice.arrival(progress), [None], 0.2),
        "ticket_lines": dice.spoiled(
            [_generate_ticket_line(dice) for _ in range(dice.choice([0, 1, 2, 12]))],
            [None],
        ),
        "received_ts": dice.arrival(progress),
    }


def _generate_notification(
    dice: RandomValueGenerator, number: int, progress: float
) -> Record:
    times = [
        "2025-03-09T02:30:00Z",
        "2025-03-09T02:30:00.123456789+05:45",
        "2025-03-09 02:30:00",
        "1741000000",
        None,
    ]
    return {
        "delivery_id": number,
        "notice_id": dice.spoiled(
            str(dice.randint(0, number)), [dice.choice(BLANKS), "hot", "hot"], 0.3
        ),
        "order_status": dice.choice(
            ["reserved", "shipped", "returned", "expired", "cancelled", "Shipped", None]
        ),
        "item": _generate_ticket_line(dice),
        "occurred_at": dice.choice(times),
        "received_ts": dice.arrival(progress),
    }


def _generate_stored_level(
    dice: RandomValueGenerator, number: int, progress: float
) -> Record:
    return {
        "record_key": f"{dice.choice(SKUS)}:{dice.choice(LOCATION_IDS)}",
        "sku": dice.choice(SKUS),
        "location_id": dice.choice(LOCATION_IDS),
        "on_hand": dice.choice([-4, 5, 5]),
        "reserved": dice.choice([0, 0, 2]),
        "in_transit": dice.choice([0, 0, -1, 30]),
        "last_updated": dice.arrival(progress),
        "version": dice.choice([0, 1, 2, 3, 3, 2**40]),
    }


def _generate_published_level(
    dice: RandomValueGenerator, number: int, progress: float
) -> Record:
    level = _generate_stored_level(dice, number, progress)
    properties = {
        "sku": level["sku"],
        "locationId": dice.spoiled(level["location_id"], [None]),
        "onHand": dice.spoiled(level["on_hand"], ["7", "lots"]),
        "reserved": level["reserved"],
        "inTransit": level["in_transit"],
        "lastUpdated": _generate_time_value(
            dice, dice.spoiled(level["last_updated"], [None], 0.2)
        ),
        "version": level["version"],
        "availableToSell": -1,
    }
    payload = dice.spoiled(_generate_payload(dice, properties), [None], 0.15)
    return {
        "seq": number * 3,
        "record_key": level["record_key"],
        "payload": payload,
        "published_ts": timestamp_at(hours=number),
    }


def _generate_stock_request(
    dice: RandomValueGenerator, number: int, progress: float
) -> Record:
    item = {"sku": dice.sku(), "location_id": dice.place()}
    return {
        "lookup_id": number,
        **item,
        "wanted_qty": dice.quantity(),
        "requested_ts": dice.arrival(progress),
    }


def _count(dice: RandomValueGenerator, number: int, progress: float) -> Record:
    item = {"sku": dice.sku(), "location_id": dice.place()}
    counted_ts = dice.spoiled(dice.arrival(progress), [None])
    return {
        "count_id": number,
        **item,
        "counted_qty": dice.quantity(),
        "counted_ts": counted_ts,
    }
