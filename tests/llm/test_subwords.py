"""Tests for cached subword encoding against the reference tokenizer, and for word hashing."""

from __future__ import annotations

import os
from itertools import product
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from booktally.llm.arrays import lengths_to_offsets, hash_byte_ranges
from booktally.llm.subwords import DEFAULT_VOCABULARY, SubwordEncoder

# Synthetic fragments that concatenate into random words of varying length, some with null bytes.
TEXT_FRAGMENTS = [*"  b\0\n.é語\uffff", " a", " internationali", "<|endoftext|>"]


@pytest.mark.parametrize("remembered_words", [0, 16, 2**20])
def test_token_ids_match_tokenizer_for_any_cache_size(remembered_words):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    encoder = SubwordEncoder(remembered_words=remembered_words)
    rng = Random(1)
    batches = [
        ["".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(60))) for _ in range(5)]
        for _ in range(100)
    ]
    for texts in [[], [""], *batches, batches[-1]]:
        ids, offsets = encoder.encode(pa.array(texts, pa.string()), 2)
        expected = [
            [*tokenizer.encode(text, add_special_tokens=False).ids, 2] for text in texts
        ]
        assert [
            ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
        ] == expected


def test_hashes_match_if_and_only_if_bytes_match():
    parts = [b"", b"\0", b"a", b"abcdefg", b"abcdefgh", b"hgfedcba"]
    words = [b"".join(combination) for combination in product(parts, repeat=4)]
    offsets = lengths_to_offsets([len(word) for word in words])
    hashes = hash_byte_ranges(
        np.frombuffer(b"".join(words), np.uint8), offsets[:-1], offsets[1:]
    )
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))
