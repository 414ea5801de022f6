"""SQL expression builders for string predicates and conversions."""

from collections.abc import Iterable, Mapping
from string import ascii_lowercase, ascii_uppercase

# Code points treated as whitespace in identifiers. Non-breaking spaces are excluded.
WHITESPACE_CHARS = r"\u0009-\u000D\u001C-\u0020\u1680\u2000-\u2006\u2008-\u200A\u2028\u2029\u205F\u3000"

_NUMBER_PATTERN = r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"
_BIGINT_DIGITS = 19


def has_text(text: str) -> str:
    """Check that ``text`` is not null, empty or all whitespace. Never evaluates to null.

    A string comparison short-circuits the regex in the common case, which halves the cost of validating the log.
    """
    starts_with_visible_ascii = f"{text} >= '!' AND {text} < '~'"
    return f"({text} IS NOT NULL AND ({starts_with_visible_ascii} OR {text} RLIKE r'[^{WHITESPACE_CHARS}]'))"


def is_in(text: str, values: Iterable[str]) -> str:
    """Check whether ``text`` exactly matches one of the literal ``values``. Never evaluates to null."""
    return f"({text} IS NOT NULL AND {text} IN ({', '.join(map(repr, values))}))"


def map_codes(text: str, mapping: Mapping[str, str]) -> str:
    """Look up the code ``text`` in ``mapping``, returning null for unknown codes."""
    cases = " ".join(f"WHEN {code!r} THEN {value!r}" for code, value in mapping.items())
    return f"CASE {text} {cases} END"


def ascii_upper(text: str) -> str:
    """Uppercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return f"translate({text}, '{ascii_lowercase}', '{ascii_uppercase}')"


def ascii_lower(text: str) -> str:
    """Lowercase the ASCII letters in ``text``, leaving other characters unchanged."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def stock_key(sku: str = "sku", location: str = "location_id") -> str:
    """Build the composite stock key from a SKU and location. The key is null if either part is null."""
    return f"concat({sku}, ':', {location})"


def parse_scaled_bigint(text: str, scale: int = 0) -> str:
    """Parse ``text`` as a decimal number, multiply it by ``10**scale`` and truncate toward zero.

    Evaluates to null if ``text`` is not numeric or the result overflows 64 bits. The decimal point is shifted
    with string operations, since casting to double or decimal could lose precision in the trailing digits.
    """
    mantissa = f"ltrim('-', substring_index(lower({text}), 'e', 1))"
    exponent = f"CAST(split_part(concat(lower({text}), 'e0'), 'e', 2) AS DOUBLE)"
    decimal_position = (
        f"length(substring_index({mantissa}, '.', 1)) + {exponent} + {scale}"
    )
    width = f"CAST(greatest(0, least({decimal_position}, length({text}) + {_BIGINT_DIGITS})) AS INT)"
    digits = f"rpad(replace({mantissa}, '.', ''), {width}, '0')"
    sign = f"IF(startswith({text}, '-'), '-0', '0')"
    return rf"""
        CASE WHEN {text} RLIKE r'\A-?\d{{1,{_BIGINT_DIGITS - 1 - scale}}}\z' THEN CAST({text} AS BIGINT) * {10**scale}
             WHEN {text} RLIKE r'{_NUMBER_PATTERN}' THEN try_cast(concat({sign}, {digits}) AS BIGINT) END"""
