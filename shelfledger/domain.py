"""Inventory domain model: event types, stock counters and record schemas."""

from typing import NamedTuple

COUNTERS = ("on_hand", "reserved", "in_transit")


class CounterEffect(NamedTuple):
    """Per-counter multipliers applied to an event's quantity.

    A ``signed`` event type uses the quantity as sent. Other types use its absolute value, because
    source systems use inconsistent signs for decrements.
    """

    signed: bool
    on_hand: int = 0
    reserved: int = 0
    in_transit: int = 0


# The nine event types and their effects on the counters.
COUNTER_EFFECTS = {
    "RECEIPT": CounterEffect(signed=True, on_hand=+1),
    "TRANSFER_IN": CounterEffect(signed=True, on_hand=+1, in_transit=-1),
    "TRANSFER_OUT": CounterEffect(signed=False, on_hand=-1),
    "ADJUSTMENT": CounterEffect(signed=True, on_hand=+1),
    "SALE": CounterEffect(signed=False, on_hand=-1),
    "RETURN": CounterEffect(signed=True, on_hand=+1),
    "RESERVATION": CounterEffect(signed=False, on_hand=-1, reserved=+1),
    "RELEASE": CounterEffect(signed=False, on_hand=+1, reserved=-1),
    "FULFILLMENT": CounterEffect(signed=False, reserved=-1),
}
EVENT_TYPES = tuple(COUNTER_EFFECTS)
DEMAND_TYPES = ("SALE", "FULFILLMENT")
TRANSFER_TYPES = ("TRANSFER_OUT", "TRANSFER_IN")
RESERVATION_TYPES = ("RESERVATION", "RELEASE", "FULFILLMENT")

# Expected event types per source system. Validation does not enforce this.
EVENT_TYPES_BY_SOURCE = {
    "WMS": ("RECEIPT", "TRANSFER_IN", "TRANSFER_OUT", "ADJUSTMENT"),
    "POS": ("SALE", "RETURN"),
    "ECOMMERCE": ("RESERVATION", "RELEASE", "FULFILLMENT"),
}

Schema = dict[str, str]
"""Ordered mapping of column names to Spark SQL types. Use ``df.select(*schema)`` to select the columns."""

EVENT_BODY_SCHEMA: Schema = {
    "event_id": "string",
    "event_type": "string",
    "sku": "string",
    "location_id": "string",
    "quantity_delta": "bigint",
    "source_system": "string",
    "event_ts": "timestamp",
    "correlation_id": "string",
    "user_id": "string",
    "reason": "string",
}
KEYED_EVENT_SCHEMA: Schema = {"record_key": "string", **EVENT_BODY_SCHEMA}
CANONICAL_EVENT_SCHEMA: Schema = {**KEYED_EVENT_SCHEMA, "ingest_ts": "timestamp"}
LOGGED_EVENT_SCHEMA: Schema = {"seq": "bigint", **CANONICAL_EVENT_SCHEMA}
REJECTED_EVENT_SCHEMA: Schema = {**LOGGED_EVENT_SCHEMA, "reject_reason": "string"}
DEAD_LETTER_SCHEMA: Schema = {
    "seq": "bigint",
    "record_key": "string",
    "payload": "string",
    "ingest_ts": "timestamp",
    "reject_reason": "string",
}

LEVEL_BODY_SCHEMA: Schema = {
    "sku": "string",
    "location_id": "string",
    "on_hand": "bigint",
    "reserved": "bigint",
    "in_transit": "bigint",
    "last_updated": "timestamp",
    "version": "bigint",
}
STORED_LEVEL_SCHEMA: Schema = {"record_key": "string", **LEVEL_BODY_SCHEMA}
LEVEL_SCHEMA: Schema = {
    **STORED_LEVEL_SCHEMA,
    "available_to_sell": "bigint",
    "total_quantity": "bigint",
}


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
