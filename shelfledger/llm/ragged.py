"""Ragged arrays stored as flat values plus offsets, for vectorized numpy operations on a batch of texts."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``. The rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, strings: pa.Array) -> "Ragged":
        """Build a ragged byte array from an Arrow string or binary array, which must not contain nulls."""
        strings = strings.cast(pa.large_binary())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        offsets = self.offsets.tolist()
        return (self.values[start:end] for start, end in zip(offsets, offsets[1:]))

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.offsets)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Return the rows at ``row_indices``, in that order."""
        starts = self.offsets[row_indices]
        lengths = self.offsets[1:][row_indices] - starts
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(starts - offsets[:-1], lengths)
        value_indices += np.arange(len(value_indices))
        return Ragged(self.values[value_indices], offsets)

    def joined(self, bounds: np.ndarray) -> "Ragged":
        """Concatenate consecutive rows, so that output row ``i`` spans input rows ``bounds[i]:bounds[i + 1]``."""
        return Ragged(self.values, self.offsets[bounds])

    def extended(self, other: "Ragged") -> "Ragged":
        """Return a copy with the rows of ``other`` appended."""
        offsets = np.concatenate([self.offsets, other.offsets[1:] + len(self.values)])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def with_last(self, value: int) -> "Ragged":
        """Return a copy with ``value`` appended to every row."""
        return Ragged(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self.offsets)),
        )

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array with one list per row."""
        return pa.LargeListArray.from_arrays(self.offsets, self.values)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


@dataclass(frozen=True)
class Chunks:
    """Texts split into dictionary-encoded chunks, so that each distinct chunk is processed only once.

    Row ``i`` of ``uses`` lists the chunks of text ``i`` as indices into ``distinct``.
    """

    distinct: pa.Array
    uses: Ragged

    @classmethod
    def of(cls, texts: Ragged, split_mask: np.ndarray) -> "Chunks":
        """Split ``texts`` at text boundaries and before every byte where ``split_mask`` is true."""
        is_boundary = np.append(split_mask, True)
        is_boundary[texts.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        encoded = Ragged(texts.values, chunk_offsets).to_binary().dictionary_encode()
        chunk_indices = Ragged(
            encoded.indices.to_numpy().astype(np.intp),
            np.searchsorted(chunk_offsets, texts.offsets),
        )
        return cls(encoded.dictionary, chunk_indices)

    def concatenate(self, chunk_rows: Ragged) -> Ragged:
        """Concatenate the per-chunk rows for each text."""
        return chunk_rows.take(self.uses.values).joined(self.uses.offsets)

    def total(self, chunk_values: np.ndarray) -> np.ndarray:
        """Sum the per-chunk integer values for each text."""
        return np.diff(
            lengths_to_offsets(chunk_values[self.uses.values])[self.uses.offsets]
        )
