"""Word shingling and fast similarity sketching, vectorized over batches of texts."""

import numpy as np
import pyarrow as pa
import xxhash

from shelfledger.llm.ragged import Ragged, lengths_to_offsets

_NORMALIZATION_TABLE = bytes.maketrans(b"\t\n\v\f\r", b"     ").lower()
_EMPTY_SLOT = np.uint64(2**64 - 1)
_SPLITMIX_GAMMA = 0x9E3779B97F4A7C15
_VALUE_BITS = 44


def shingle_sets(texts: pa.Array, words_per_shingle: int) -> Ragged:
    """Return each text's distinct shingles as sorted 64-bit hashes.

    Texts are split on ASCII whitespace, and only ASCII letters are lowercased. A text with fewer than
    ``words_per_shingle`` words yields a single shingle of all its words, and a text with no words yields none.
    """
    word_hashes = _hash_words(Ragged.of_bytes(texts).with_last(ord(" ")))
    # Zero-pad each text so that its shingles do not cross into the next text.
    pad_width = words_per_shingle - 1
    padded = np.insert(
        word_hashes.values, np.repeat(word_hashes.offsets[1:], pad_width), 0
    )
    window_hashes = np.zeros(len(padded) - pad_width, np.uint64)
    for shift in range(words_per_shingle):
        window_hashes *= np.uint64(_SPLITMIX_GAMMA)
        window_hashes += padded[shift : shift + len(window_hashes)]
    starts = word_hashes.offsets[:-1] + pad_width * np.arange(len(word_hashes))
    counts = np.maximum(word_hashes.lengths - pad_width, word_hashes.lengths > 0)
    rows = [
        np.sort(window_hashes[start : start + count])
        for start, count in zip(starts.tolist(), counts.tolist())
    ]
    hashes = np.concatenate(rows)
    offsets = lengths_to_offsets(counts)
    is_new = np.ones(len(hashes) + 1, bool)
    is_new[1:-1] = hashes[1:] != hashes[:-1]
    is_new[offsets] = True
    return Ragged(hashes[is_new[:-1]], lengths_to_offsets(is_new[:-1])[offsets])


def compute_similarity_sketches(sets: Ragged, size: int) -> np.ndarray:
    """Compute a sketch of ``size`` values for each set.

    The probability that two sketches match at a given position is the Jaccard similarity of their sets.

    Implements fast similarity sketching (Dahlgaard, Knudsen and Thorup, 2017). Each round hashes every element to a
    bin and to a value greater than those of all earlier rounds, and each bin keeps its minimum. A sketch is complete
    once no bin is empty, which takes O(size log size + elements) hashes in expectation. After ``size`` rounds, each
    further round assigns all elements to one bin in turn, so even a single element fills every bin. The number of
    matching positions obeys Chernoff bounds. For an empty set, all bins remain ``_EMPTY_SLOT``.
    """
    sketches = np.full((len(sets), size), _EMPTY_SLOT)
    pending = np.flatnonzero(sets.lengths)
    elements = sets.values
    row_offsets = np.repeat(np.arange(len(sets)) * size, sets.lengths)
    for round_index in range(2 * size):
        if not len(pending):
            break
        hashes = _splitmix64_finalize(
            elements + np.uint64(_SPLITMIX_GAMMA * (round_index + 1) % 2**64)
        )
        bins = (
            (hashes >> _VALUE_BITS).view(np.int64) * size >> (64 - _VALUE_BITS)
            if round_index < size
            else round_index - size
        )
        np.minimum.at(
            sketches.ravel(),
            row_offsets + bins,
            hashes & (2**_VALUE_BITS - 1) | (round_index << _VALUE_BITS),
        )
        has_empty_bins = sketches[pending].max(axis=1) == _EMPTY_SLOT
        if not has_empty_bins.all():
            element_mask = np.repeat(has_empty_bins, sets.lengths[pending])
            pending = pending[has_empty_bins]
            elements = elements[element_mask]
            row_offsets = row_offsets[element_mask]
    return sketches


def compute_band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Compute a 64-bit LSH key for each band of each sketch. Each band is hashed with a different seed."""
    keys = np.tile(np.arange(n_bands, dtype=np.uint64), (len(sketches), 1))
    for values in np.split(sketches, sketches.shape[1] // n_bands, axis=1):
        keys = _splitmix64_finalize(keys * np.uint64(_SPLITMIX_GAMMA) + values)
    return keys.view(np.int64)


def _hash_words(texts: Ragged) -> Ragged:
    """Hash the words of each text. Every text must end in a space."""
    normalized = texts.values.tobytes().translate(_NORMALIZATION_TABLE)
    boundaries = np.flatnonzero(
        np.diff(np.frombuffer(normalized, np.uint8) != ord(" "), prepend=False)
    )
    starts, ends = boundaries[::2], boundaries[1::2]
    word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
    words = (
        Ragged(word_bytes, lengths_to_offsets(ends - starts))
        .to_binary()
        .dictionary_encode()
    )
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.dictionary.to_numpy(zero_copy_only=False)),
        np.uint64,
    )
    return Ragged(hashes[words.indices.to_numpy()], starts.searchsorted(texts.offsets))


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer in place."""
    values ^= values >> 30
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values
