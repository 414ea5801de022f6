"""Tests that the caching encoder returns the same token IDs as the reference tokenizer."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from shelfledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from shelfledger.llm.tables import resolve_tokenizer_path
from shelfledger.llm.tokenizing import Encoder
from tests.llm.corpus import EDGE_CASE_ROWS, get_reference_token_ids

TEXT_FRAGMENTS = [
    *"  \n\n\t\r\x1c\x85\xa0 　'.,<|>#1aZéΣİ😀日̸́=",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


def generate_fuzz_texts(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(count)
    ]


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, WORD_TOKENIZER])
def test_token_ids_match_reference_under_cache_eviction(name):
    encoder = Encoder(resolve_tokenizer_path(name), memory_bytes=20_000)
    batches = [
        generate_fuzz_texts(1, 4000),
        [text or "" for _, text in EDGE_CASE_ROWS],
        ["", ""],
        generate_fuzz_texts(2, 4000),
    ]

    actual = [
        ids.tolist()
        for texts in batches
        for ids in encoder.encode(pa.array(["skipped", *texts])[1:])
    ]

    assert actual == get_reference_token_ids(
        name, [text for texts in batches for text in texts]
    )
    assert encoder.count(pa.array(batches[0])).tolist() == [
        len(ids) for ids in actual[:4000]
    ]


def test_encodes_whole_texts_when_token_boundaries_are_unknown(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "other.json"))
    texts = generate_fuzz_texts(3, 300)

    actual = Encoder(str(tmp_path / "other.json")).encode(pa.array(texts))

    assert [ids.tolist() for ids in actual] == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
