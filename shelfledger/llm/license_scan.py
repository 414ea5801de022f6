"""License detection: match notice phrases and SPDX tags in one Aho-Corasick pass and evaluate the SPDX expressions.

Matching is word-based, where a word is a run of digits, ASCII letters (case-insensitive) and non-ASCII characters.
Separators are ignored, so a notice still matches when it is line-wrapped, punctuated or inside a comment.
"""

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import islice

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfledger.llm.license_expressions import (
    PERMISSIVENESS_BY_FAMILY,
    LicensePolicy,
    normalize_license_id,
    parse_expression,
)
from shelfledger.llm.runtime import Columns, map_batches
from shelfledger.llm.tables import select_texts


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase that indicates a license, with the confidence that a text containing it is under that license."""

    phrase: str
    label: str
    confidence: float = 0.9


BASE_NOTICES = (
    LicenseNotice("under the mit license", "mit"),
    LicenseNotice("apache license version 2", "apache-2"),
    LicenseNotice("cc by nc", "cc-by-nc"),
)
# Names of common public licenses and distinctive phrases from their standard notices.
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("mit license", "mit", 0.6),
    LicenseNotice("permission is hereby granted free of charge", "mit"),
    LicenseNotice("apache license 2 0", "apache-2"),
    LicenseNotice("redistribution and use in source and binary forms", "bsd"),
    LicenseNotice("bsd license", "bsd", 0.6),
    LicenseNotice("mozilla public license", "mpl"),
    LicenseNotice("eclipse public license", "epl"),
    LicenseNotice("gnu general public license", "gpl", 0.8),
    LicenseNotice("gnu general public license version 2", "gpl-2"),
    LicenseNotice("gnu general public license version 3", "gpl-3"),
    LicenseNotice("gnu lesser general public license", "lgpl"),
    LicenseNotice("gnu affero general public license", "agpl"),
    LicenseNotice("gnu free documentation license", "gfdl"),
    LicenseNotice("cc by 4 0", "cc-by"),
    LicenseNotice("creative commons attribution 4 0", "cc-by"),
    LicenseNotice("cc by sa", "cc-by-sa"),
    LicenseNotice("creative commons attribution sharealike", "cc-by-sa"),
    LicenseNotice("creative commons attribution noncommercial", "cc-by-nc"),
    LicenseNotice("cc by nd", "cc-by-nd"),
    LicenseNotice("cc0 1 0", "cc0"),
    LicenseNotice("released into the public domain", "public-domain", 0.8),
    LicenseNotice("all rights reserved", "all-rights-reserved", 0.7),
)
SPDX_TAG = "spdx license identifier"

_WORD_PATTERN = re.compile(rb"[0-9A-Za-z\x80-\xFF]+")
_WORD_BYTES = frozenset((string.ascii_letters + string.digits).encode()) | frozenset(
    range(0x80, 0x100)
)
_NORMALIZATION_TABLE = bytes(
    byte if byte in _WORD_BYTES else ord(" ") for byte in range(256)
).lower()
_SPDX_VALUE_PATTERN = re.compile(rb"[ \t]*:([A-Za-z0-9.+() \t-]*)")
_FINDINGS_TYPE = "array<struct<phrase string, word bigint, labels array<string>, expression string, freedom double>>"
_SCHEMA = f"doc_id bigint, n_words bigint, findings {_FINDINGS_TYPE}, labels array<string>, score double, freedom double"


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[LicenseNotice] = NOTICES,
    permissiveness: Mapping[str, float] = PERMISSIVENESS_BY_FAMILY,
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``findings``, sorted distinct ``labels``, ``score`` and ``freedom`` per row.

    Each finding has a ``phrase``, its zero-based start index ``word``, ``labels``, ``freedom`` and, for SPDX tags,
    the ``expression``. Overlapping matches are all reported. ``score`` is the highest confidence of any finding:
    1 for a tag, 0 if there are no findings. ``freedom`` is the lowest permissiveness of any finding, from 0 to 1,
    or null if there are none. A tag whose expression cannot be parsed is labelled ``invalid-expression`` and grants
    no permissions. Null and empty texts have no words and no findings. Requires no shuffle.
    """
    hashable_notices = tuple(notices)
    policy = LicensePolicy(dict(permissiveness))

    def scan_batch(batch: pa.RecordBatch) -> Columns:
        automaton = _build_automaton(hashable_notices)
        rows = [
            _scan_text(text, automaton, policy)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        return {
            "doc_id": batch["doc_id"],
            **{name: [row[name] for row in rows] for name in rows[0]},
        }

    return map_batches(select_texts(docs), scan_batch, _SCHEMA)


def _join_and_pad_words(words: list[bytes]) -> str:
    """Join words with spaces and decode one character per byte. Padding both ends enforces whole-word matches."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


@lru_cache(maxsize=4)
def _build_automaton(notices: tuple[LicenseNotice, ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for notice in (*notices, LicenseNotice(SPDX_TAG, "invalid-expression", 1.0)):
        words = notice.phrase.encode().translate(_NORMALIZATION_TABLE).split()
        _, existing_notices = automaton.get(_join_and_pad_words(words), (0, ()))
        automaton.add_word(
            _join_and_pad_words(words), (len(words), (*existing_notices, notice))
        )
    automaton.make_automaton()
    return automaton


def _matches(
    padded_text: str, automaton: ahocorasick.Automaton
) -> Iterator[tuple[int, int, LicenseNotice]]:
    """Yield the start word index, exclusive end index and notice of each match, ordered by end index."""
    prev_offset, word_count = 0, 0
    for end_offset, (length, notices) in automaton.iter(padded_text):
        word_count += padded_text.count(" ", prev_offset, end_offset)
        prev_offset = end_offset
        yield from ((word_count - length, word_count, notice) for notice in notices)


def _scan_text(
    text: bytes, automaton: ahocorasick.Automaton, policy: LicensePolicy
) -> dict:
    words = text.translate(_NORMALIZATION_TABLE).split()
    word_matches = _WORD_PATTERN.finditer(text)
    words_consumed = 0
    findings, score = [], 0.0
    for start, end, notice in _matches(_join_and_pad_words(words), automaton):
        labels = [notice.label]
        expression = None
        permissiveness = policy.freedom_of(notice.label)
        if notice.phrase == SPDX_TAG:
            last_word = next(islice(word_matches, end - words_consumed - 1, None))
            words_consumed = end
            if (
                value_match := _SPDX_VALUE_PATTERN.match(text, last_word.end())
            ) is None:
                continue
            if (parsed := parse_expression(value_match[1].decode())) is not None:
                labels = sorted(
                    {normalize_license_id(name) for name in parsed.licenses}
                )
                expression = parsed.text
                permissiveness = policy.evaluate(parsed)
        score = max(score, notice.confidence)
        findings.append(
            dict(
                phrase=notice.phrase,
                word=start,
                labels=labels,
                expression=expression,
                freedom=permissiveness,
            )
        )
    return {
        "n_words": len(words),
        "findings": sorted(
            findings, key=lambda finding: (finding["word"], finding["phrase"])
        ),
        "labels": sorted(
            {label for finding in findings for label in finding["labels"]}
        ),
        "score": score,
        "freedom": min((finding["freedom"] for finding in findings), default=None),
    }


# DuckDB reference query that finds the base notices in each document.
BASE_NOTICES_SQL = r"""
WITH parts AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place FROM parts),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three,
           lead(word, 3) OVER w AS fourth
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
found AS (
    SELECT doc_id, place, CASE WHEN three = 'under the mit' AND fourth = 'license' THEN 'mit'
                               WHEN three = 'apache license version' AND fourth = '2' THEN 'apache-2'
                               WHEN three = 'cc by nc' THEN 'cc-by-nc' END AS label
    FROM phrases WHERE label IS NOT NULL)
SELECT doc_id, any_value(len(words)) AS n_words, count(label) AS n_base, min(place) AS first_word,
       max(place) AS last_word, coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM parts LEFT JOIN found USING (doc_id)
GROUP BY doc_id
"""
