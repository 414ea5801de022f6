"""Per-key state in Spark's state store, updated from one pre-aggregated row per key and batch.

This is the only Python code in the stock jobs that runs on executors. It is pickled by value,
so the library does not need to be installed there.

Each processor call costs an Arrow batch and several JVM round trips, far more than the state update itself,
so each call handles a whole *shard* of keys. Initially every key has its own entry in the shard's map state.
Each entry write is also a round trip, so a shard switches to multi-key *pages* when many keys change at once.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Sequence
from itertools import islice
from math import ceil
from operator import attrgetter
from types import SimpleNamespace
from zlib import crc32

from pyspark import cloudpickle
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.streaming.stateful_processor import MapState, TimerValues
from pyspark.sql.types import ArrayType, StructField, StructType

from shelfledger.domain import COUNTERS, Schema, to_ddl
from shelfledger.functions.columns import aliased_columns
from shelfledger.operators.skew import group_hash

cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATE_NAME = "level"
PAGES_STATE_NAME = "level_pages"
# State is keyed by shard, so changing this value invalidates existing checkpoints.
SHARDS = 1024

_MIN_KEYS_TO_SCAN = 4
_SCAN_LIMIT_PER_KEY = 3
_MIN_CHANGES_TO_PAGE = 16
_KEYS_PER_PAGE = 96

StateUpdateFn = Callable[[dict, Row], dict]
"""Maps a key's current state and next run to its new state. An empty dict means no state."""


def advance(
    runs: DataFrame,
    step: StateUpdateFn,
    state_schema: Schema,
    keys: Sequence[str] = ("record_key",),
) -> DataFrame:
    """Apply ``step`` to each streamed row, emitting ``keys``, ``run``, the new state fields and each ``<field>_before``.

    The columns of ``runs`` must be strings, integers or booleans.
    """
    before_schema = {f"{name}_before": dtype for name, dtype in state_schema.items()}
    key_schema = dict.fromkeys(keys, "string")
    output_schema = {**key_schema, "run": "bigint", **state_schema, **before_schema}
    processor = _BulkStateProcessor(
        step,
        StructType.fromDDL(to_ddl(key_schema)),
        StructType.fromDDL(to_ddl(state_schema)),
        list(output_schema),
    )
    json_expr = "to_json(struct(*), map('ignoreNullFields', 'false'))"
    shards = runs.select(
        *aliased_columns(shard=f"pmod({group_hash(keys)}, {SHARDS})", fields=json_expr)
    ).groupBy("shard")
    array_schema = {name: f"array<{dtype}>" for name, dtype in output_schema.items()}
    return _explode_arrays(
        shards.transformWithState(
            processor, to_ddl(array_schema), outputMode="Update", timeMode="None"
        )
    )


def read_checkpoint_state(spark: SparkSession, checkpoint_path: str) -> DataFrame:
    """Read the keys and state fields checkpointed by ``advance``, as of the last committed batch."""
    entries = spark.read.load(checkpoint_path, "statestore", stateVarName=STATE_NAME)
    unpaged_state = entries.select("user_map_key.*", "user_map_value.*")
    try:
        pages = spark.read.load(
            checkpoint_path, "statestore", stateVarName=PAGES_STATE_NAME
        ).select("user_map_value.*")
    except SparkRuntimeException as error:
        # Checkpoints written before paging was introduced do not have this state variable.
        if f"{PAGES_STATE_NAME} is not defined" in str(error):
            return unpaged_state
        raise
    return unpaged_state.unionByName(_explode_arrays(pages))


def compute_next_level(level: dict, run: Row) -> dict:
    """Return the stock level after applying a run of events."""
    timestamps = [
        ts for ts in (level.get("latest_micros"), run.latest_micros) if ts is not None
    ]
    return {
        "sku": level.get("sku", run.sku),
        "location_id": level.get("location_id", run.location_id),
        **{counter: _compute_next_counter(level, run, counter) for counter in COUNTERS},
        "last_micros": run.last_micros,
        "latest_micros": max(timestamps, default=None),
        "version": level.get("version", 0) + run.events,
    }


def next_shelf(shelf: dict, run: Row) -> dict:
    """Return a key's stockout alert state after applying a run of events."""
    return {
        "on_hand": _compute_next_counter(shelf, run, "on_hand"),
        "version": shelf.get("version", 0) + run.events,
        "had_stock": shelf.get("had_stock", False) or run.additions > 0,
    }


def next_served(served: dict, offer: Row) -> dict:
    """Return the version and message ``seq`` a subscriber serves after a batch's delete and best candidate update."""
    current = {} if offer.deletes else served
    is_newer = offer.version is not None and (
        not current or offer.version > current["version"]
    )
    return {"version": offer.version, "seq": offer.seq} if is_newer else current


def next_release(release: dict, held: Row) -> dict:
    """Return the release for a timed-out reservation from its aggregated units, or no state if it never held any."""
    if not release and held.held_units <= 0:
        return {}
    item = {"sku": held.sku, "location_id": held.location_id}
    return {**item, "deadline": held.deadline, "held_units": max(held.held_units, 0)}


def _compute_next_counter(state: dict, run: Row, counter: str) -> int:
    value = max(
        run[f"{counter}_floor"], state.get(counter, 0) + int(run[f"{counter}_net"])
    )
    if value >= 2**63:
        raise OverflowError(f"{counter} of {run.record_key} exceeds 64 bits")
    return value


def _explode_arrays(df: DataFrame) -> DataFrame:
    return df.selectExpr(f"inline(arrays_zip({', '.join(df.columns)}))")


class _RowStateProcessor(StatefulProcessor):
    def __init__(
        self,
        step: StateUpdateFn,
        key_type: StructType,
        state_type: StructType,
        columns: Sequence[str],
    ) -> None:
        self._step = step
        self._key_type = key_type
        self._state_type = state_type
        self._columns = columns

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._states = _ShardStateStore(handle, self._key_type, self._state_type)

    def handleInputRows(
        self, key: tuple[int], rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        field_names = self._state_type.names
        make_row = Row(*self._columns)
        runs_by_key = defaultdict(list)
        for run in sorted(rows, key=attrgetter("run")):
            runs_by_key[tuple(run[name] for name in self._key_type.names)].append(run)
        stored_states = self._states.read(runs_by_key)
        changes = {}
        for state_key, runs in runs_by_key.items():
            state = initial_state = dict(
                zip(field_names, stored_states.get(state_key, ()))
            )
            for run in runs:
                previous_state, state = state, self._step(state, run)
                yield make_row(
                    *state_key,
                    run.run,
                    *map(state.get, field_names),
                    *map(previous_state.get, field_names),
                )
            if state != initial_state:
                changes[state_key] = (
                    tuple(state[name] for name in field_names) if state else None
                )
        self._states.write(changes)


class _BulkStateProcessor(_RowStateProcessor):
    """Read each run's ``fields`` as a JSON string and return a shard's results as a single row of arrays.

    Spark serializes rows to and from Python cell by cell, which would otherwise cost more than the state updates.
    """

    def handleInputRows(
        self, key: tuple[int], rows: Iterator[Row], timerValues: TimerValues
    ) -> Iterator[Row]:
        runs = json.loads(
            f"[{','.join(row.fields for row in rows)}]",
            object_hook=lambda fields: _RunRecord(**fields),
        )
        results = super().handleInputRows(key, runs, timerValues)
        yield Row(*self._columns)(*zip(*results))


class _RunRecord(SimpleNamespace):
    """A record with ``Row``-style field access by name, without the linear search."""

    __getitem__ = SimpleNamespace.__getattribute__


class _ShardStateStore:
    """Per-key state for the current shard, stored either entirely as individual entries or entirely in pages.

    A page holds one array per field. Keys are hashed to pages and the page count grows with the key count,
    so the cost per key is independent of shard size.
    """

    def __init__(
        self,
        handle: StatefulProcessorHandle,
        key_type: StructType,
        state_type: StructType,
    ) -> None:
        array_fields = [
            StructField(field.name, ArrayType(field.dataType))
            for field in (*key_type, *state_type)
        ]
        self._entries = handle.getMapState(STATE_NAME, key_type, state_type)
        self._pages = handle.getMapState(
            PAGES_STATE_NAME, StructType().add("page", "long"), StructType(array_fields)
        )
        self._counts = handle.getValueState(
            "page_counts", StructType().add("pages", "long").add("keys", "long")
        )
        self._key_width = len(key_type)

    def read(self, keys: Collection[tuple]) -> dict[tuple, tuple]:
        """Return the stored states for ``keys``. The result may include other keys from the shard."""
        self._held, self._is_whole = _fetch_entries(self._entries, keys)
        self._page_count, self._key_count = (
            None if self._held else self._counts.get()
        ) or (0, len(self._held))
        if self._page_count:
            self._held = self._read_pages({self._page_of(key) for key in keys})
        return self._held

    def write(self, changes: dict[tuple, tuple | None]) -> None:
        """Upsert state for a subset of the keys from the preceding ``read``. A value of None deletes the key."""
        if not self._page_count and (
            len(changes) < _MIN_CHANGES_TO_PAGE or not self._is_whole
        ):
            for key, state in changes.items():
                _upsert_or_remove_entry(self._entries, key, state)
            return
        previous_counts = self._page_count, self._key_count
        self._key_count += sum(
            (state is not None) - (key in self._held) for key, state in changes.items()
        )
        if self._page_count and self._key_count <= self._page_count * _KEYS_PER_PAGE:
            page_ids = {self._page_of(key) for key in changes}
        else:
            page_ids = self._add_pages()
        self._write_pages(page_ids, self._held | changes)
        if (self._page_count, self._key_count) != previous_counts:
            self._counts.update((self._page_count, self._key_count))

    def _add_pages(self) -> range:
        """Load the whole shard for rehashing, and at least double the page count to amortize the cost."""
        if self._page_count:
            self._held = self._read_pages(range(self._page_count))
        elif self._held:
            self._entries.clear()
        self._page_count = max(
            1, 2 * self._page_count, ceil(1.5 * self._key_count / _KEYS_PER_PAGE)
        )
        return range(self._page_count)

    def _page_of(self, key: tuple) -> int:
        return crc32(ascii(key).encode()) % self._page_count

    def _read_pages(self, page_ids: Collection[int]) -> dict[tuple, tuple]:
        pages, _ = _fetch_entries(self._pages, [(page_id,) for page_id in page_ids])
        key_width = self._key_width
        return {
            row[:key_width]: row[key_width:]
            for page in pages.values()
            for row in zip(*page)
        }

    def _write_pages(
        self, page_ids: Collection[int], states: dict[tuple, tuple | None]
    ) -> None:
        rows_by_page = defaultdict(list)
        for key, state in states.items():
            if state is not None:
                rows_by_page[self._page_of(key)].append((*key, *state))
        for page_id in page_ids:
            _upsert_or_remove_entry(
                self._pages, (page_id,), tuple(map(list, zip(*rows_by_page[page_id])))
            )


def _fetch_entries(
    map_state: MapState, keys: Collection[tuple]
) -> tuple[dict[tuple, tuple], bool]:
    """Return the entries for ``keys``, possibly with others, and whether the whole map was read. Costs O(len(keys)).

    A scan fetches many entries per round trip. If it hits the scan limit, the remaining keys use point lookups.
    """
    scanned = {}
    if len(keys) >= _MIN_KEYS_TO_SCAN:
        scan_limit = _SCAN_LIMIT_PER_KEY * len(keys)
        scanned = {
            tuple(key): value for key, value in islice(map_state.iterator(), scan_limit)
        }
        if len(scanned) < scan_limit:
            return scanned, True
    looked_up = {key: map_state.getValue(key) for key in keys if key not in scanned}
    return (
        scanned | {key: value for key, value in looked_up.items() if value is not None},
        False,
    )


def _upsert_or_remove_entry(
    map_state: MapState, key: tuple, value: tuple | None
) -> None:
    if value:
        map_state.updateValue(key, value)
    else:
        map_state.removeKey(key)
