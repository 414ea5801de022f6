"""JSON encoding and decoding of events and stock levels. Decoding errors set a status instead of failing the job."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from shelfledger.domain import (
    DEAD_LETTER_SCHEMA,
    EVENT_BODY_SCHEMA,
    EVENT_TYPES,
    LEVEL_SCHEMA,
    LEVEL_BODY_SCHEMA,
    LOGGED_EVENT_SCHEMA,
    Schema,
)
from shelfledger.functions.columns import with_columns, struct_of
from shelfledger.functions.text import is_in, parse_scaled_bigint
from shelfledger.functions.times import (
    parse_epoch_timestamp,
    is_in_timestamp_range,
    parse_iso_timestamp,
)
from shelfledger.operators.validation import REJECT_REASON

# Mappings from column name to JSON property name for events and stock levels.
EVENT_PROPERTIES = {
    "event_id": "eventId",
    "event_type": "eventType",
    "sku": "sku",
    "location_id": "locationId",
    "quantity_delta": "quantityDelta",
    "source_system": "sourceSystem",
    "event_ts": "timestamp",
    "correlation_id": "correlationId",
    "user_id": "userId",
    "reason": "reason",
}
LEVEL_PROPERTIES = {
    "sku": "sku",
    "location_id": "locationId",
    "on_hand": "onHand",
    "reserved": "reserved",
    "in_transit": "inTransit",
    "last_updated": "lastUpdated",
    "version": "version",
    "available_to_sell": "availableToSell",
    "total_quantity": "totalQuantity",
}

_STRICT_JSON_OPTIONS = """
    map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'bad')"""
# Matches the end of a property name followed by a number with a fraction or an exponent. It cannot
# match inside a string, where every quote is escaped with a backslash.
_FRACTIONAL_PROPERTY_PATTERN = (
    r'"(?<=\w")\s*+:\s*+(-?(?:0|[1-9]\d*+)(?=[.eE])(?:\.\d++)?(?:[eE][+-]?\d++)?)'
)
_NESTED_VALUE_PATTERN = r'"\s*+:\s*+[\[{]'
# Captures the text up to the next number outside a string, then the number, unless it is used as a property name.
_NEXT_NUMBER_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\d-]++)*+)(-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+)(?!\s*+:)'


def decode_events(messages: DataFrame) -> DataFrame:
    """Decode each message's ``payload`` into typed event columns and add a ``status``.

    The status is 'ok', 'null' for a missing payload or 'decode' for a malformed one; event columns
    are populated only for 'ok' rows. A missing quantity defaults to 0, a missing timestamp defaults
    to ``ingest_ts``, and an unknown event type becomes null.
    """
    return _decode(
        messages,
        EVENT_BODY_SCHEMA,
        EVENT_PROPERTIES,
        absent="null",
        broken="decode",
        finish={
            "event_type": f"IF({is_in('event_type', EVENT_TYPES)}, event_type, NULL)",
            "quantity_delta": "coalesce(quantity_delta, 0)",
            "event_ts": "coalesce(event_ts, ingest_ts)",
        },
    )


def validate_messages(messages: DataFrame) -> DataFrame:
    """Decode and validate ``messages``. Only invalid rows get a ``reject_reason`` and keep their payload."""
    validated_df = with_columns(
        decode_events(messages),
        reject_reason=f"IF(status = 'ok', {REJECT_REASON}, status)",
    )
    return with_columns(
        validated_df, payload="IF(reject_reason IS NULL, NULL, payload)"
    )


def accepted(validated_df: DataFrame) -> DataFrame:
    """Return the valid events from the output of ``validate_messages``."""
    return validated_df.filter("reject_reason IS NULL").selectExpr(*LOGGED_EVENT_SCHEMA)


def dead_letters(validated_df: DataFrame) -> DataFrame:
    """Return the rejected messages from the output of ``validate_messages``, with their original payloads."""
    return validated_df.filter("reject_reason IS NOT NULL").selectExpr(
        *DEAD_LETTER_SCHEMA
    )


def decode_levels(messages: DataFrame) -> DataFrame:
    """Decode each message's ``payload`` into typed stock level columns and add a ``status``.

    The status is 'ok', 'tombstone' for a missing payload or 'unreadable' for a malformed one; level
    columns are populated only for 'ok' rows. Missing numbers default to 0. Derived quantities are
    recomputed rather than read from the payload.
    """
    numeric_exprs = {
        name: f"coalesce({name}, 0)"
        for name, data_type in LEVEL_BODY_SCHEMA.items()
        if data_type == "bigint"
    }
    derived_exprs = {
        "available_to_sell": "greatest(on_hand, 0)",
        "total_quantity": f"try_add({numeric_exprs['on_hand']}, {numeric_exprs['in_transit']})",
    }
    return _decode(
        messages,
        LEVEL_BODY_SCHEMA,
        LEVEL_PROPERTIES,
        absent="tombstone",
        broken="unreadable",
        finish=numeric_exprs | derived_exprs,
    )


def encode_levels(levels: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Encode each stock level as a ``record_key`` and a nine-property JSON ``payload``, keeping ``passthrough_cols``."""
    return levels.selectExpr(
        "record_key",
        f"{_to_json_expr(LEVEL_SCHEMA, LEVEL_PROPERTIES)} AS payload",
        *passthrough_cols,
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Replace the event body columns with a JSON ``payload`` for publishing."""
    return with_columns(
        events, payload=_to_json_expr(EVENT_BODY_SCHEMA, EVENT_PROPERTIES)
    ).drop(*EVENT_BODY_SCHEMA)


def _to_json_expr(schema: Schema, properties: Mapping[str, str]) -> str:
    """Build the SQL that serializes the columns to JSON. Timestamps become epoch seconds with microsecond precision."""

    def value_expr(column: str) -> str:
        return (
            f"unix_micros({column}) * 0.000001BD"
            if schema[column] == "timestamp"
            else column
        )

    fields = struct_of(
        f"{value_expr(column)} AS `{name}`" for column, name in properties.items()
    )
    return f"to_json({fields}, map('ignoreNullFields', 'false'))"


def _decode(
    messages: DataFrame,
    schema: Schema,
    properties: Mapping[str, str],
    *,
    absent: str,
    broken: str,
    finish: Mapping[str, str],
) -> DataFrame:
    """Decode each payload into the columns of ``schema`` and add a ``status``.

    ``absent`` and ``broken`` are the statuses for null and malformed payloads. ``finish`` holds SQL
    expressions that override or add columns on successfully decoded rows.
    """
    parsed_df = _with_parsed_properties(
        messages, [properties[column] for column in schema]
    )
    value_exprs = {}
    conditions = ["_object IS NOT NULL"]
    for column, data_type in schema.items():
        value_exprs[column], success_condition = _build_conversion_exprs(
            column, data_type, properties[column]
        )
        if success_condition:
            conditions.append(success_condition)
    typed_df = with_columns(
        with_columns(parsed_df, **value_exprs), _readable=" AND ".join(conditions)
    )

    status_expr = f"CASE WHEN payload IS NULL THEN '{absent}' WHEN _readable THEN 'ok' ELSE '{broken}' END AS status"
    output_exprs = {column: column for column in schema} | dict(finish)
    fields = [
        status_expr,
        *(
            f"IF(_readable, {sql}, NULL) AS {column}"
            for column, sql in output_exprs.items()
        ),
    ]
    # Use a generator to block predicate pushdown. A filter would be pushed below plain projections
    # and re-parse the payload for each column it references.
    return typed_df.selectExpr(*messages.columns, f"inline(array({struct_of(fields)}))")


def _build_conversion_exprs(
    column: str, data_type: str, property_name: str
) -> tuple[str, str | None]:
    """Return the SQL that converts ``property_name`` to ``column``, and its success condition if it can fail."""
    raw_value = f"_object.`{property_name}`"
    if data_type == "bigint":
        return (
            parse_scaled_bigint(raw_value),
            f"({raw_value} IS NULL OR {column} IS NOT NULL)",
        )
    if data_type == "timestamp":
        return (
            f"coalesce({parse_iso_timestamp(raw_value)}, {parse_epoch_timestamp(raw_value)})",
            f"({raw_value} IS NULL OR {is_in_timestamp_range(column)})",
        )
    return raw_value, None


def _with_parsed_properties(
    messages: DataFrame, property_names: list[str]
) -> DataFrame:
    """Add ``_object``, a struct of the properties as strings, or null unless the payload is one strict JSON object.

    This works around two ``from_json`` limitations. It reads fractional numbers as doubles, which cannot
    hold an epoch timestamp with microsecond precision, so they are quoted first. It also ignores trailing
    content after the first value, so the payload is parsed as the first element of an array that must end
    with a sentinel containing the payload's hash. Nested values must be preserved as written, so in payloads
    that have them every number is quoted with a marker, which is used to remove the quotes after parsing.
    """
    payload_hash = "CAST(xxhash64(payload) AS STRING)"
    marked_df = with_columns(
        messages,
        _mark=f"IF(payload RLIKE r'{_NESTED_VALUE_PATTERN}', concat('#', {payload_hash}, '#'), NULL)",
    )
    quoted_payload = f"""IF(_mark IS NULL,
        regexp_replace(payload, r'{_FRACTIONAL_PROPERTY_PATTERN}', '":"$1"'),
        regexp_replace(payload, r'{_NEXT_NUMBER_PATTERN}', concat('$1"', _mark, '$2"')))"""
    envelope = f"""concat('{{"items":[', {quoted_payload}, ',{{"{property_names[0]}":"', {payload_hash}, '"}}]}}')"""
    envelope_schema = f"items array<struct<{', '.join(f'`{name}`: string' for name in property_names)}>>, bad string"
    parsed_df = with_columns(
        marked_df,
        _json=f"from_json({envelope}, '{envelope_schema}', {_STRICT_JSON_OPTIONS})",
    )
    is_well_formed = f"_json.bad IS NULL AND size(_json.items) = 2 AND get(_json.items, 1).`{property_names[0]}` = {payload_hash}"
    marker_pattern = """concat('^', _mark, '|"', _mark, '([^"]*)"')"""
    unmarked_struct = struct_of(
        f"regexp_replace(get(_json.items, 0).`{name}`, {marker_pattern}, '$1') AS `{name}`"
        for name in property_names
    )
    return with_columns(
        parsed_df,
        _object=f"IF({is_well_formed}, IF(_mark IS NULL, get(_json.items, 0), {unmarked_struct}), NULL)",
    )
