"""UTC date arithmetic and strict timestamp parsing, independent of the session time zone."""

from datetime import date, timedelta

from shelfledger.functions.text import parse_scaled_bigint

EPOCH = date(1970, 1, 1)

# Durations in microseconds.
MILLISECOND = 1_000
MINUTE = 60_000 * MILLISECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_ISO_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)\z"
)
_MINUTES_END = len("yyyy-MM-ddTHH:mm")


def floor_div(dividend: str, divisor: int) -> str:
    """Divide and round toward negative infinity, so that pre-epoch timestamps fall into the correct period."""
    return f"(({dividend} - pmod({dividend}, {divisor})) DIV {divisor})"


def micros_between(start_ts: str, end_ts: str) -> str:
    """Compute ``end_ts`` minus ``start_ts`` in microseconds."""
    return f"(unix_micros({end_ts}) - unix_micros({start_ts}))"


def period_index(ts: str, period_micros: int) -> str:
    """Compute the index of the fixed-length period containing ``ts``, counted from the Unix epoch."""
    return floor_div(f"unix_micros({ts})", period_micros)


def period_start(ts: str, period_micros: int) -> str:
    """Round ``ts`` down to the start of its fixed-length period."""
    return f"timestamp_micros({period_index(ts, period_micros)} * {period_micros})"


def utc_date(ts: str) -> str:
    """Extract the UTC date from ``ts``."""
    return f"date_from_unix_date(CAST({period_index(ts, DAY)} AS INT))"


def utc_midnight(day: date) -> str:
    """Return the UTC start of ``day`` as a timestamp literal, which allows predicate pushdown."""
    return f"TIMESTAMP '{day} 00:00:00Z'"


def on_utc_date(ts: str, day: date) -> str:
    """Check whether ``ts`` falls on ``day`` in UTC."""
    return f"({ts} >= {utc_midnight(day)} AND {ts} < {utc_midnight(day + timedelta(days=1))})"


def week_start(day: str) -> str:
    """Round the date ``day`` down to the Monday of its week."""
    return f"date_sub({day}, weekday({day}))"


def is_in_timestamp_range(ts: str) -> str:
    """Check whether ``ts`` falls within the years 1 to 9999."""
    return f"({ts} >= TIMESTAMP '0001-01-01 00:00:00Z' AND {ts} <= TIMESTAMP '9999-12-31 23:59:59.999999Z')"


def parse_iso_timestamp(text: str) -> str:
    """Parse an ISO-8601 timestamp with Z or an offset, truncated to microseconds. Invalid input yields null."""
    after_minutes = _MINUTES_END + 1
    with_seconds = (
        f"IF(substr({text}, {after_minutes}, 1) = ':', {text}, "
        f"overlay({text} PLACING ':00' FROM {after_minutes} FOR 0))"
    )
    is_well_formed = (
        f"{text} RLIKE r'{_ISO_TIMESTAMP_PATTERN}' AND NOT startswith({text}, '0000')"
    )
    return f"CASE WHEN {is_well_formed} THEN try_cast({with_seconds} AS TIMESTAMP) END"


def parse_epoch_timestamp(text: str) -> str:
    """Parse epoch seconds with an optional fraction, truncated to microseconds. Invalid input yields null."""
    return f"timestamp_micros({parse_scaled_bigint(text, scale=6)})"


def parse_compact_timestamp(text: str) -> str:
    """Parse a UTC timestamp in the 14-digit yyyyMMddHHmmss format. Invalid input yields null."""
    as_iso = (
        f"regexp_replace({text}, '(....)(..)(..)(..)(..)(..)', '$1-$2-$3T$4:$5:$6Z')"
    )
    return rf"CASE WHEN {text} RLIKE r'\A(?!0000)\d{{14}}\z' THEN try_cast({as_iso} AS TIMESTAMP) END"
