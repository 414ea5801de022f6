"""Tests for sharded processor state: per-key results and the number of JVM round trips."""

from collections import defaultdict
from random import Random
from unittest.mock import Mock

import pytest
from pyspark.sql import Row
from pyspark.sql.types import StructType

from shelfledger.sources import tables
from shelfledger.streaming import processors
from shelfledger.streaming.subscriber import LevelSubscriber
from tests.support import rows
from tests.test_streaming import StreamJobHarness, published


def test_keys_in_same_shard_are_updated_retained_and_deleted_independently(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(processors, "SHARDS", 1)
    harness = StreamJobHarness(
        spark,
        tmp_path,
        LevelSubscriber,
        "serving",
        "quarantine",
        table=tables.STOCK_LEVEL_LOG,
    )
    harness.feed(*(published(seq, f"K{seq}", version=5) for seq in range(100)))
    harness.feed(
        *(published(100 + n, f"K{n}", version=5 + n % 2) for n in range(99)),
        published(199, "K99"),
    )
    small_batch = {"K0": 6, "K1": 6, "K97": 6, "K98": 7, "K99": 1, "new": 1}
    serving_df = harness.feed(
        *(
            published(200 + n, key, version=small_batch[key])
            for n, key in enumerate(small_batch)
        )
    ).result()

    expected = {f"K{n}": (6, 100 + n) if n % 2 else (5, n) for n in range(99)}
    expected |= {"K0": (6, 200), "K98": (7, 203), "K99": (1, 204), "new": (1, 205)}
    assert rows(serving_df, "record_key", "version", "seq") == sorted(
        (key, *level) for key, level in expected.items()
    )


@pytest.mark.parametrize(
    "offered, scanned, looked_up", [(1000, 1000, 0), (10, 30, 10), (1, 0, 1)]
)
def test_bulk_state_scan_is_proportional_to_batch_size(offered, scanned, looked_up):
    stored_state = {(f"K{n}",): (5, n) for n in range(1000)}
    entries = iter(stored_state.items())
    map_state = Mock(
        **{"iterator.return_value": entries, "getValue.side_effect": stored_state.get}
    )
    schemas = StructType().add("record_key", "string"), StructType().add(
        "version", "long"
    ).add("seq", "long")
    columns = ["record_key", "run", "version", "seq", "version_before", "seq_before"]
    processor = processors._RowStateProcessor(processors.next_served, *schemas, columns)
    processor.init(Mock(**{"getMapState.return_value": map_state}))
    make_row = Row("record_key", "run", "deletes", "version", "seq")
    input_rows = [
        make_row(f"K{999 - n}", 1, False, 5 if n else 6, 1000 + n)
        for n in range(offered)
    ]

    output_rows = list(processor.handleInputRows((0,), iter(input_rows), None))

    assert [row.seq_before for row in output_rows] == [999 - n for n in range(offered)]
    assert (len(stored_state) - len(list(entries)), map_state.getValue.call_count) == (
        scanned,
        looked_up,
    )
    map_state.updateValue.assert_called_once_with(("K999",), (6, 1000))


class ShardHarness:
    """Runs the subscriber's processor on a single shard with a dict-backed mock state store."""

    def __init__(self):
        self.stored = defaultdict(dict)
        self._variables = []
        schemas = StructType().add("record_key", "string"), StructType().add(
            "version", "long"
        ).add("seq", "long")
        columns = [
            "record_key",
            "run",
            "version",
            "seq",
            "version_before",
            "seq_before",
        ]
        self._stepper = processors._RowStateProcessor(
            processors.next_served, *schemas, columns
        )
        self._stepper.init(
            Mock(getMapState=self._variable, getValueState=self._variable)
        )

    def offer(self, versions):
        """Process one version per key, where None deletes the key, and return each key's previous version."""
        for variable in self._variables:
            variable.reset_mock()
        make_row = Row("record_key", "run", "deletes", "version", "seq")
        input_rows = (
            make_row(key, 0, version is None, version, 0)
            for key, version in versions.items()
        )
        return {
            row.record_key: row.version_before
            for row in self._stepper.handleInputRows((0,), input_rows, None)
        }

    @property
    def exchanges(self):
        """Number of state store calls made by the last batch."""
        return sum(len(variable.method_calls) for variable in self._variables)

    def _variable(self, name, *schemas):
        entries = self.stored[name]
        methods = {
            "iterator": lambda: iter(entries.items()),
            "getValue": entries.get,
            "updateValue": entries.__setitem__,
            "removeKey": lambda key: entries.pop(key, None),
            "clear": entries.clear,
            "get": lambda: entries.get(()),
            "update": lambda value: entries.update({(): value}),
        }
        self._variables.append(
            Mock(
                **{
                    f"{method}.side_effect": effect
                    for method, effect in methods.items()
                }
            )
        )
        return self._variables[-1]


@pytest.mark.parametrize("size", [1000, 10_000])
def test_state_store_calls_are_bounded_for_bulk_and_single_key_updates(size):
    shard = ShardHarness()
    keys = [f"K{n}" for n in range(size)]
    for version, batch_keys in enumerate([keys[:20], keys, keys]):
        shard.offer(dict.fromkeys(batch_keys, version))
        assert shard.exchanges <= size / 25

    assert shard.offer({"K7": 9}) == {"K7": 2}
    assert shard.exchanges <= 4
    assert (
        max(len(page[0]) for page in shard.stored[processors.PAGES_STATE_NAME].values())
        < 150
    )


@pytest.mark.parametrize("seed", range(5))
def test_state_stays_consistent_as_shard_grows_and_empties(seed):
    shard = ShardHarness()
    expected = {}
    rng = Random(seed)
    for size in (3, 10, 40, 200, 1500, 1500):
        keys = [None, "", *(f"K\u00e4{n}" for n in range(size))]
        for batch_size in (1, 5, size // 2, size, 2):
            versions = {
                key: rng.choice([None, *range(5)])
                for key in rng.sample(keys, batch_size)
            }
            assert shard.offer(versions) == {key: expected.get(key) for key in versions}
            for key, version in versions.items():
                expected[key] = (
                    None if version is None else max(version, expected.get(key) or 0)
                )

    assert shard.offer(dict.fromkeys(expected)) == expected
    assert (
        not shard.stored[processors.STATE_NAME]
        and not shard.stored[processors.PAGES_STATE_NAME]
    )
    assert [shard.offer({"new": version}) for version in (1, 2)] == [
        {"new": None},
        {"new": 1},
    ]
