"""Quality rules: a table of thresholds, compiled into one projection of built-in functions.

Words are the runs of characters other than ASCII white space, and lines end at a line feed.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    expr,
    flatten,
    get,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    rtrim,
    shiftleft,
    shiftright,
    size,
    sort_array,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shelfledger.llm.expressions import let, array_indices, record, with_temp_column
from shelfledger.llm.tables import select_texts, sanitize_text


@dataclass(frozen=True)
class QualityRule:
    """A document passes if the count ``measure``, divided by the count ``per`` if given, is within both limits.

    A ratio to nothing passes. ``base`` marks the rules that hold for prose of any language and source.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    base: bool = False

    def value(self, counts: Column) -> Column:
        """What the limits apply to."""
        return (
            counts[self.measure]
            if self.per is None
            else try_divide(counts[self.measure], counts[self.per])
        )

    def fails(self, counts: Column) -> Column:
        """Whether the value is beyond a limit; never null."""
        return coalesce(
            (self.value(counts) < self.low) | (self.value(counts) > self.high),
            lit(False),
        )


QUALITY_RULES = (
    QualityRule("word_count", "n_words", low=50, base=True),
    QualityRule(
        "repeated_word_ratio", "n_repeat_words", "n_words", high=0.5, base=True
    ),
    QualityRule("mean_word_length", "word_chars", "n_words", low=3, high=10),
    QualityRule("symbol_ratio", "n_symbols", "n_words", high=0.1),
    QualityRule("capital_ratio", "n_capitals", "word_chars", high=0.3),
    QualityRule("stop_word_ratio", "n_stop_words", "n_words", low=0.02),
    QualityRule("duplicate_line_ratio", "n_dup_lines", "n_lines", high=0.5),
    QualityRule("bullet_line_ratio", "n_bullet_lines", "n_lines", high=0.9),
    QualityRule("ellipsis_line_ratio", "n_ellipsis_lines", "n_lines", high=0.3),
)

# The most frequent function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it for was on with as be by are this at from have not
    der die und den von zu das sich mit des auf für ist im nicht dem ein eine als
    de la le et les en un du une que est pour par dans avec qui pas sur au
    el y los las se del por con no una su para es al lo
    """.split())

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NGRAM_SIZE = 3


def assess_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Per row: ``doc_id``, the counts, each rule's ratio, ``failed_rules``, ``base_failed`` and ``kept``.

    Null and empty texts have zero counts and null ratios, and fail only rules on counts. Nothing is shuffled.
    """
    return select_texts(docs).select(
        "doc_id", inline(array(evaluate_rules(col("text"), rules, stop_words)))
    )


def filter_by_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that pass every rule, with all their columns."""
    judged, kept = with_temp_column(
        docs, evaluate_rules(expr(sanitize_text()), rules, stop_words)["kept"]
    )
    return judged.filter(col(kept)).drop(kept)


def evaluate_rules(
    text: Column, rules: Sequence[QualityRule], stop_words: Collection[str]
) -> Column:
    """The rule table as one expression over a text that is not null."""

    def names_failed(counts: Column, among: Sequence[QualityRule]) -> Column:
        names = array(*(when(rule.fails(counts), rule.name) for rule in among)).cast(
            "array<string>"
        )
        return array_compact(names)

    def judge(counts: Column) -> Column:
        return record(
            **{name: counts[name].cast("bigint") for name in measures},
            base_failed=size(
                names_failed(counts, [rule for rule in rules if rule.base])
            )
            > 0,
            kept=size(names_failed(counts, rules)) == 0,
            failed_rules=array_join(names_failed(counts, rules), ","),
            **{rule.name: rule.value(counts) for rule in rules if rule.per},
        )

    measures = {
        "n_words": lambda parts: size(parts.words),
        "word_chars": lambda parts: length(array_join(parts.words, "")),
        "n_symbols": lambda _: regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": lambda parts: size(parts.lines)
        - size(array_distinct(parts.lines)),
        "n_repeat_words": lambda parts: _count_repeated_ngram_words(parts.words),
        "n_lines": lambda parts: size(parts.lines),
        "n_capitals": lambda _: regexp_count(text, lit(r"\p{Lu}")),
        "n_stop_words": lambda parts: size(
            F.filter(parts.words, lambda word: _is_among(word, stop_words))
        ),
        "n_bullet_lines": lambda parts: size(
            F.filter(parts.lines, lambda line: line.rlike(r"\A\s*[-*•‣◦]"))
        ),
        "n_ellipsis_lines": lambda parts: size(
            F.filter(parts.lines, _ends_with_ellipsis)
        ),
    }
    split = record(
        words=regexp_extract_all(text, lit(_WORD_PATTERN), 0),
        lines=F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)),
    )
    return let(
        let(
            split,
            lambda parts: record(
                **{name: count(parts) for name, count in measures.items()}
            ),
        ),
        judge,
    )


def _is_among(word: Column, stop_words: Collection[str]) -> Column:
    # Listing the spellings costs less than lowering every word.
    return word.isin(
        sorted(
            {
                spell(stop)
                for stop in stop_words
                for spell in (str, str.capitalize, str.upper)
            }
        )
    )


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _count_repeated_ngram_words(words: Column) -> Column:
    """How many words lie in a window that occurs more than once.

    Sorted hashes single out the few windows that may repeat. Sorting those by their words then decides exactly.
    """

    def repeats(ordered: Column, key) -> Column:
        def has_twin(item: Column, at: Column) -> Column:
            return (key(item) == key(get(ordered, at - 1))) | (
                key(item) == key(get(ordered, at + 1))
            )

        return F.filter(ordered, has_twin)

    def window(start: Column) -> list[Column]:
        return [words[start + step] for step in range(_NGRAM_SIZE)]

    def with_words(start: Column) -> Column:
        return record(phrase=concat_ws(" ", *window(start)), start=start)

    starts = array_indices(F.slice(words, _NGRAM_SIZE, size(words)))
    hashed = sort_array(
        transform(starts, lambda at: shiftleft(xxhash64(*window(at)), 32).bitwiseOR(at))
    )
    suspects = let(
        hashed, lambda ordered: repeats(ordered, lambda item: shiftright(item, 32))
    )
    spelled = sort_array(
        transform(
            suspects, lambda item: with_words(item.bitwiseAND(0x7FFFFFFF).cast("int"))
        )
    )
    repeated = let(spelled, lambda ordered: repeats(ordered, lambda item: item.phrase))
    covered = transform(
        repeated,
        lambda item: array(*(item.start + step for step in range(_NGRAM_SIZE))),
    )
    return size(array_distinct(flatten(covered)))


# The base counts and the base verdict of every document, in DuckDB's SQL.
BASE_COUNTS_SQL = r"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
           [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM parts),
phrases AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS phrase
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place)),
twins AS (SELECT * FROM phrases WHERE phrase IS NOT NULL QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1),
covered AS (SELECT doc_id, count(DISTINCT place + step) AS n FROM twins, range(3) AS steps(step) GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN covered USING (doc_id)
"""
