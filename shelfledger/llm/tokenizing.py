"""Text encoding with a ``tokenizers`` vocabulary, cached so that each distinct word is tokenized once.

A BPE tokenizer never merges across pre-tokenizer boundaries. Texts are split at a subset of those boundaries and
the token ids of each chunk are cached, which produces the same ids as the library at a fraction of the cost.
"""

import json
import os
import string
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shelfledger.llm.ragged import Chunks, Ragged, lengths_to_offsets

BATCH_BYTES = 1 << 22

# Pre-tokenizer pattern for vocabularies with end-of-word suffixes: contractions, letters, single digits, other symbols.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_UNSAFE, _GAP, _VISIBLE, _ALPHANUMERIC, _PUNCTUATION = range(5)
_CHUNKS_PER_CALL = 4096


class Encoder:
    """Batch encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)`` with truncation disabled.

    The chunk cache is limited to ``memory_bytes``. When it overflows, the newer half is evicted, since frequent
    words tend to be seen early. Texts are not split if the tokenizer's boundaries are unknown.
    """

    def __init__(self, path: str, memory_bytes: int = 64 << 20) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._kinds = _classify_bytes(self._tokenizer)
        self._memory_bytes = memory_bytes
        self.id_type = np.dtype(
            "<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4"
        )
        self._known = pa.array([], pa.large_binary())
        self._known_ids = self._ask_library(self._known)

    def encode(self, texts: pa.Array) -> Ragged:
        """Return the token ids of each text."""
        chunks = self._cut(Ragged.of_bytes(texts))
        return chunks.concatenate(self._ids_of(chunks.distinct))

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        chunks = self._cut(Ragged.of_bytes(texts))
        return chunks.total(self._ids_of(chunks.distinct).lengths)

    def _cut(self, texts: Ragged) -> Chunks:
        byte_classes = np.frombuffer(
            texts.values.tobytes().translate(self._kinds), np.uint8
        )
        split_mask = np.zeros(len(byte_classes), bool)
        split_mask[:-1] = (byte_classes[:-1] == _GAP) & (byte_classes[1:] >= _VISIBLE)
        # Ignore the lookahead at the last byte of a text, since the next byte belongs to another text.
        split_mask[texts.offsets[texts.offsets > 0] - 1] = False
        split_mask[1:] |= (byte_classes[:-1] == _ALPHANUMERIC) & (
            byte_classes[1:] == _PUNCTUATION
        )
        return Chunks.of(texts, split_mask)

    def _ids_of(self, chunks: pa.Array) -> Ragged:
        chunk_indices = (
            pc.index_in(self._known, value_set=chunks).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(chunk_indices >= 0)
        cache_indices = np.full(len(chunks), -1)
        cache_indices[chunk_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        new_chunks = chunks.take(misses)
        self._known_ids = self._known_ids.extended(self._ask_library(new_chunks))
        self._known = pa.concat_arrays([self._known, new_chunks])
        ids = self._known_ids.take(cache_indices)
        while 2 * self._known.nbytes > self._memory_bytes and len(self._known):
            older_half = np.arange(len(self._known) // 2)
            self._known, self._known_ids = self._known.take(
                older_half
            ), self._known_ids.take(older_half)
        return ids

    def _ask_library(self, chunks: pa.Array) -> Ragged:
        words = chunks.cast(pa.large_string()).to_numpy(zero_copy_only=False).tolist()
        ids: list[int] = []
        lengths: list[int] = []
        for start in range(0, len(words), _CHUNKS_PER_CALL):
            batch = words[start : start + _CHUNKS_PER_CALL]
            batch_ids = [
                encoding.ids
                for encoding in self._tokenizer.encode_batch_fast(
                    batch, add_special_tokens=False
                )
            ]
            ids.extend(chain.from_iterable(batch_ids))
            lengths.extend(map(len, batch_ids))
        return Ragged(
            np.array(ids, self.id_type), lengths_to_offsets(np.array(lengths, np.int64))
        )


@lru_cache(maxsize=1)
def encoder_for(path: str) -> Encoder:
    """Return the encoder for a tokenizer file, cached per process and reused by successive tasks."""
    return Encoder(path)


def _classify_bytes(tokenizer: Tokenizer) -> bytes:
    """Build a lookup table from byte value to byte class. Split rules never match an ``_UNSAFE`` byte."""
    byte_classes = np.full(256, _UNSAFE, np.uint8)
    added_tokens = list(tokenizer.get_added_tokens_decoder().values())
    if _has_known_token_boundaries(tokenizer) and all(
        _is_bracketed(token) for token in added_tokens
    ):
        byte_classes[0x21:0x7F] = byte_classes[0xC2:] = _VISIBLE
        byte_classes[list(b" \n")] = _GAP
        byte_classes[list((string.ascii_letters + string.digits).encode())] = (
            _ALPHANUMERIC
        )
        byte_classes[list(string.punctuation.replace("'", "").encode())] = _PUNCTUATION
        added_bytes = [
            byte
            for token in added_tokens
            for byte in token.content.encode()
            if byte_classes[byte] != _ALPHANUMERIC
        ]
        byte_classes[[*_WHITESPACE_LEAD_BYTES, *added_bytes]] = _UNSAFE
    return byte_classes.tobytes()


def _is_bracketed(token) -> bool:
    return token.content[0] in "<[" and not (
        token.lstrip or token.rstrip or token.single_word or token.normalized
    )


def _has_known_token_boundaries(tokenizer: Tokenizer) -> bool:
    def get_steps(component, sequence_key: str) -> list[dict]:
        config = (
            json.loads(component.__getstate__())
            if component is not None
            else {sequence_key: []}
        )
        return config.get(sequence_key, [config])

    normalizers = get_steps(tokenizer.normalizer, "normalizers")
    match get_steps(tokenizer.pre_tokenizer, "pretokenizers"):
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return not normalizers
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False},
        ]:
            collapse_whitespace = {
                "type": "Replace",
                "pattern": {"Regex": r"\s+"},
                "content": " ",
            }
            safe_normalizers = [
                {"type": "NFC"},
                {"type": "Lowercase"},
                collapse_whitespace,
            ]
            return pattern == _WORD_PATTERN and all(
                step in safe_normalizers for step in normalizers
            )
    return False
