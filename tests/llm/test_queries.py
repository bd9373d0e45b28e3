"""Tests for the columns that queries derive from operator output, checked against plain Python."""

from __future__ import annotations

import math
import os
from collections import Counter
from random import Random
from zlib import crc32

import numpy as np
import pytest
from tokenizers import Tokenizer
from xxhash import xxh64_intdigest

from booktally.llm import queries
from booktally.llm.subwords import DEFAULT_VOCABULARY
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import documents, random_text

TEXTS = dict(
    enumerate(
        [None, "Ä b", *(random_text(Random(n), 30 * n).title() for n in range(25))]
    )
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, TEXTS.items()).write.parquet(f"{path}/documents.parquet")
    return str(path)


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_language_model_excludes_held_out_fold_from_training(spark, folder):
    held_out = {doc_id: crc32(str(doc_id).encode()) % 7 == 2 for doc_id in TEXTS}
    tokens_by_doc = {
        doc_id: [*split_words(text), None] for doc_id, text in TEXTS.items()
    }
    counts = Counter(
        token
        for doc_id in TEXTS
        if not held_out[doc_id]
        for token in tokens_by_doc[doc_id]
    )
    denominator = counts.total() + len(counts) + 1
    expected = [
        (
            doc_id,
            held_out[doc_id],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        + (sum(math.log10((counts[token] + 1) / denominator) for token in tokens),)
        for doc_id, tokens in tokens_by_doc.items()
    ]
    actual = rows(queries.language_model_scores(spark, folder))
    assert_same_rows([row[:6] for row in actual], expected)
    assert any(held_out.values()) and all(-math.inf < row[6] < 0 for row in actual)


def test_fingerprints_are_formatted_as_16_hex_digits(spark, folder):
    def reference_fingerprint(words: list[bytes]) -> str:
        shingles = [words[n : n + 3] for n in range(max(len(words) - 2, bool(words)))]
        hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
        is_set = [
            2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
            for bit in range(64)
        ]
        return f"{sum(flag << bit for bit, flag in enumerate(is_set)):016x}"

    actual = dict(
        rows(queries.simhash_near_duplicates(spark, folder), "doc_id", "fingerprint")
    )
    assert actual == {
        doc_id: reference_fingerprint(split_words(text))
        for doc_id, text in TEXTS.items()
    }


def test_pieces_include_token_id_checksum(spark, folder):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )
    pieces = rows(
        queries.best_fit_packing(spark, folder),
        "doc_id",
        "start",
        "length",
        "ids_crc32",
    )
    assert len(pieces) > len(TEXTS)
    for doc_id, start, length, checksum in pieces:
        token_ids = [
            *tokenizer.encode(TEXTS[doc_id] or "", add_special_tokens=False).ids,
            2,
        ]
        assert checksum == crc32(
            np.array(token_ids[start : start + length], "<u4").tobytes()
        )


def test_shard_rows_include_text_size_and_checksum(spark, folder):
    actual = rows(
        queries.balanced_shards(spark, folder), "doc_id", "size", "text_crc32"
    )
    encoded = {doc_id: (text or "").encode() for doc_id, text in TEXTS.items()}
    assert_same_rows(
        actual,
        [(doc_id, len(text) + 1, crc32(text)) for doc_id, text in encoded.items()],
    )
