"""Diffable document fingerprints, implemented as invertible Bloom lookup tables (IBLTs) over paragraph digests.

Each paragraph digest is inserted into one cell in each of three hash tables. A cell stores a count, the XOR of its
digests and the XOR of their checksums. Subtracting two sketches cancels all shared paragraphs, and the rest are
recovered by peeling pure cells, which contain exactly one digest (Goodrich and Mitzenmacher, "Invertible Bloom
Lookup Tables", 2011). Everything is computed per row with built-in array functions.

A paragraph is a trimmed, non-blank line. Paragraphs also split after any sentence longer than
``LONG_SENTENCE_MIN_CHARS`` characters, which keeps edits local in text without line breaks. These boundaries depend
only on the sentence itself, so they are stable when the surrounding text changes. A document is treated as a set of
paragraphs: order and duplicates are ignored. Null, empty or blank text has no paragraphs.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    exists,
    expr,
    flatten,
    get,
    inline,
    lit,
    log2,
    pmod,
    raise_error,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from shelfledger.llm.expressions import let, array_indices, record, with_temp_column
from shelfledger.llm.tables import select_texts

NUM_HASH_TABLES = 3
DEFAULT_SKETCH_WIDTH = 8
LONG_SENTENCE_MIN_CHARS = 120

_LONG_SENTENCE_PATTERN = (
    rf"(?<=[.!?\n]|\A)[ \t]*+[^.!?\n]{{{LONG_SENTENCE_MIN_CHARS},}}+[.!?](?= )"
)
# Each retry quadruples the width. The maximum can recover more paragraphs than fit in a string.
_MAX_SKETCH_WIDTH = 1 << 29


def fingerprint_documents(
    docs: DataFrame, width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Return ``doc_id``, ``n_paragraphs`` and ``fingerprint`` for each row, using ``width`` cells per hash table."""

    def build_result(digests: Column) -> Column:
        return record(
            n_paragraphs=size(digests).cast("bigint"),
            fingerprint=to_fingerprint(build_sketch(digests, width)),
        )

    return select_texts(docs).select(
        "doc_id", inline(array(let(paragraph_digests(col("text")), build_result)))
    )


def compare_versions(
    versions: DataFrame, other_cols: list[str], width: int = DEFAULT_SKETCH_WIDTH
) -> DataFrame:
    """Compare ``text`` with each text column in ``other_cols``, row by row.

    Adds or replaces ``fingerprint`` and one ``<name>_diff`` struct per compared column. The struct contains that
    column's ``fingerprint``, the digests ``removed`` from and ``added`` to ``text``, the number of decode ``attempts``,
    and ``likeness``, the Jaccard similarity of the paragraph sets (1 if both are empty). If peeling stalls, only the
    affected row is retried with wider sketches until the full difference is recovered.
    """
    df, digests_col = with_temp_column(
        versions, transform(array("text", *other_cols), paragraph_digests)
    )
    sketches = transform(
        digests_col,
        lambda digests: record(digests=digests, cells=build_sketch(digests, width)),
    )
    df, sketches_col = with_temp_column(df, sketches)
    old = col(sketches_col)[0]
    new_versions = F.slice(sketches_col, 2, len(other_cols))
    df, results_col = with_temp_column(
        df, transform(new_versions, lambda new: _reconcile_sketches(old, new, width))
    )
    diffs = {
        f"{name}_diff": _summarize_diff(old, new_versions[i], col(results_col)[i])
        for i, name in enumerate(other_cols)
    }
    return df.withColumns({"fingerprint": to_fingerprint(old.cells), **diffs}).drop(
        digests_col, sketches_col, results_col
    )


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints of equal width without the source texts.

    Returns a struct of ``removed``, ``added`` and ``complete``, or null if either input is null. ``complete`` is false
    when more paragraphs differ than this width can recover.
    """
    difference = _peel_sketch(
        _subtract_sketches(from_fingerprint(old), from_fingerprint(new))
    )
    return when(old.isNotNull() & new.isNotNull(), difference)


def paragraph_digests(text: Column) -> Column:
    """Return the distinct 64-bit digests of the paragraphs in ``text``."""
    with_breaks = regexp_replace(
        coalesce(text, lit("")), _LONG_SENTENCE_PATTERN, "$0\n"
    )
    lines = transform(
        split(with_breaks, "\n"), lambda line: btrim(line, lit(" \t\v\f\r"))
    )
    return array_distinct(
        transform(array_remove(lines, ""), lambda line: xxhash64(line))
    )


def build_sketch(digests: Column, width: Column | int) -> Column:
    """Build a sketch of ``digests`` with ``NUM_HASH_TABLES * width`` cells."""
    return _build_cells(
        transform(
            digests, lambda digest: _make_cell(lit(1), digest, _digest_checksum(digest))
        ),
        lit(width),
    )


def to_fingerprint(cells: Column) -> Column:
    """Serialize a sketch as comma-separated ``count:digest:checksum`` cells, leaving empty cells blank."""

    def serialize_cell(cell: Column) -> Column:
        return when(cell.n == 0, "").otherwise(
            concat_ws(":", cell.n, F.hex(cell.digest), F.hex(cell.check))
        )

    return array_join(transform(cells, serialize_cell), ",")


def from_fingerprint(fingerprint: Column) -> Column:
    """Deserialize a sketch produced by ``to_fingerprint``."""

    def parse_fields(fields: Column) -> Column:
        return _make_cell(
            fields[0].cast("int"),
            *(conv(fields[i], 16, -10).cast("bigint") for i in (1, 2)),
        )

    def parse_cell(text: Column) -> Column:
        return when(text == "", _empty_cell()).otherwise(
            let(split(text, ":"), parse_fields)
        )

    return transform(split(fingerprint, ","), parse_cell)


def _reconcile_sketches(old: Column, new: Column, width: int) -> Column:
    """Decode the difference between two versions, retrying with wider sketches until it is fully recovered."""

    def try_decode(acc: Column, attempt_width: Column) -> Column:
        def get_sketch(version: Column) -> Column:
            return when(attempt_width == width, version.cells).otherwise(
                build_sketch(version.digests, attempt_width)
            )

        diff = _peel_sketch(
            let(
                transform(array(old, new), get_sketch),
                lambda pair: _subtract_sketches(pair[0], pair[1]),
            )
        )
        # The difference in paragraph counts is a lower bound on the diff size, so skip widths that are too small.
        should_skip = acc.found.complete | (
            F.abs(size(old.digests) - size(new.digests))
            > NUM_HASH_TABLES * attempt_width
        )
        return when(should_skip, acc).otherwise(
            record(attempts=acc.attempts + 1, found=diff)
        )

    empty_array = array().cast("array<bigint>")
    initial = record(
        attempts=lit(0),
        found=record(removed=empty_array, added=empty_array, complete=lit(False)),
    )
    return aggregate(
        lit(
            [
                width << shift
                for shift in range(0, 32, 2)
                if width << shift <= _MAX_SKETCH_WIDTH
            ]
        ),
        initial,
        try_decode,
    )


def _summarize_diff(old: Column, new: Column, result: Column) -> Column:
    diff = result.found
    old_count = size(old.digests)
    similarity = coalesce(
        try_divide(old_count - size(diff.removed), old_count + size(diff.added)),
        lit(1.0),
    )
    return record(
        fingerprint=to_fingerprint(new.cells),
        removed=diff.removed,
        added=diff.added,
        attempts=result.attempts,
        likeness=when(diff.complete, similarity).otherwise(
            raise_error("no sketch could be peeled")
        ),
    )


def _peel_sketch(difference: Column) -> Column:
    """Decode a difference sketch by repeatedly removing the digests found in pure (single-digest) cells."""

    def find_pure_cells(cells: Column) -> Column:
        return F.filter(
            cells,
            lambda cell: (F.abs(cell.n) == 1)
            & (cell.check == _digest_checksum(cell.digest)),
        )

    def make_state(cells: Column, recovered: Column) -> Column:
        return record(cells=cells, singles=find_pure_cells(cells), taken=recovered)

    def peel_once(state: Column, _: Column) -> Column:
        def remove_pure_cells(sorted_cells: Column) -> Column:
            # Deduplicate first: the same digest can appear in several pure cells.
            deduped = F.filter(
                sorted_cells,
                lambda cell, i: (i == 0)
                | (cell.digest != get(sorted_cells, i - 1).digest),
            )
            return let(deduped, subtract_items)

        def subtract_items(items: Column) -> Column:
            remaining = _subtract_sketches(
                state.cells,
                _build_cells(items, (size(state.cells) / NUM_HASH_TABLES).cast("int")),
            )
            return let(
                remaining, lambda cells: make_state(cells, concat(state.taken, items))
            )

        return when(size(state.singles) == 0, state).otherwise(
            let(sort_array(state.singles), remove_pure_cells)
        )

    def build_result(state: Column) -> Column:
        def get_digests(sign: int) -> Column:
            return sort_array(F.filter(state.taken, lambda cell: cell.n == sign).digest)

        stalled = exists(
            state.cells,
            lambda cell: (cell.n != 0) | (cell.digest != 0) | (cell.check != 0),
        )
        return record(removed=get_digests(1), added=get_digests(-1), complete=~stalled)

    def peel(cells: Column) -> Column:
        # Successful peeling needs few iterations. Hitting the limit just causes a retry with a wider sketch.
        iterations = sequence(lit(1), (4 * log2(size(cells))).cast("int"))
        return aggregate(
            iterations, make_state(cells, F.slice(cells, 1, 0)), peel_once, build_result
        )

    return let(difference, peel)


def _build_cells(items: Column, width: Column) -> Column:
    """Build a sketch from single-digest cells, grouping them by target cell with an O(n log n) sort."""

    def pack_key(cell_index: Column, item_id: Column) -> Column:
        return shiftleft(cell_index.cast("bigint"), 32) + item_id

    def make_sort_keys(item: Column, i: Column) -> Column:
        slots = (
            table * width + pmod(xxhash64(item.digest, lit(table)), width)
            for table in range(NUM_HASH_TABLES)
        )
        return array(*(pack_key(slot, i + 1) for slot in slots))

    def build(entries: Column) -> Column:
        def get_item_id(sorted_keys: Column, i: Column) -> Column:
            return sorted_keys[i].bitwiseAND(0x7FFFFFFF).cast("int")

        def fill_cells(sorted_keys: Column) -> Column:
            def merge_range(marker: Column, next_marker: Column) -> Column:
                first = entries[get_item_id(sorted_keys, marker + 1) - 1]
                rest = sequence(marker + 2, next_marker - 1)
                merged = aggregate(
                    rest,
                    first,
                    lambda acc, i: _merge_cells(
                        acc, entries[get_item_id(sorted_keys, i) - 1], 1
                    ),
                )
                return (
                    when(next_marker == marker + 1, _empty_cell())
                    .when(next_marker == marker + 2, first)
                    .otherwise(merged)
                )

            def merge_all_ranges(markers: Column) -> Column:
                return transform(
                    F.slice(markers, 2, NUM_HASH_TABLES * width),
                    lambda end, i: merge_range(markers[i], end),
                )

            return let(
                F.filter(
                    array_indices(sorted_keys),
                    lambda i: get_item_id(sorted_keys, i) == 0,
                ),
                merge_all_ranges,
            )

        # Item id 0 is a sentinel that marks the start of a cell. One extra sentinel terminates the last cell.
        sentinels = transform(
            sequence(lit(0), NUM_HASH_TABLES * width),
            lambda cell_index: pack_key(cell_index, lit(0)),
        )
        return let(
            sort_array(concat(sentinels, flatten(transform(entries, make_sort_keys)))),
            fill_cells,
        )

    return let(items, build)


def _subtract_sketches(left: Column, right: Column) -> Column:
    return zip_with(left, right, lambda cell, other: _merge_cells(cell, other, -1))


def _merge_cells(cell: Column, other: Column, sign: int) -> Column:
    return _make_cell(
        cell.n + sign * other.n,
        cell.digest.bitwiseXOR(other.digest),
        cell.check.bitwiseXOR(other.check),
    )


def _make_cell(count: Column, digest: Column, checksum: Column) -> Column:
    return record(n=count, digest=digest, check=checksum)


def _empty_cell() -> Column:
    return expr("named_struct('n', 0, 'digest', 0L, 'check', 0L)")


def _digest_checksum(digest: Column) -> Column:
    return xxhash64(digest, lit(NUM_HASH_TABLES))
