"""Tests for tokenisation and packing, checked against the reference tokenizer and exhaustive search."""

from __future__ import annotations

import os
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from booktally.frames import create_local_dataframe
from booktally.llm.bin_completion import (
    best_fit_decreasing,
    count_bins,
    solve_bin_packing,
)
from booktally.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from booktally.llm.queries import build_packing_plan
from booktally.llm.subwords import DEFAULT_VOCABULARY, SubwordEncoder
from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\t",
    " ",
    " ",
    "　",
    "\x85",
    "\x1c",
    "'s",
    "'",
    ".",
    ",",
]
EDGE_CASE_FRAGMENTS += ["a", "the", "É", "à", "7", "確", "😀", "<|endoftext|>"]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
    )
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder():
    return SubwordEncoder()


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14).map("".join),
        min_size=2,
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    token_ids, offsets = encoder.encode(pa.array(texts)[1:], 2)
    assert [part.tolist() for part in np.split(token_ids, offsets[1:-1])] == list(
        map(encode, texts[1:])
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        SubwordEncoder(str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def optimal_bin_count(lengths: list[int], capacity: int) -> int:
    @cache
    def search(item_index: int, loads: tuple[int, ...]) -> int:
        if item_index == len(lengths):
            return len(loads)
        options = [(*loads, lengths[item_index])] + [
            (*loads[:bin_index], load + lengths[item_index], *loads[bin_index + 1 :])
            for bin_index, load in enumerate(loads)
            if load + lengths[item_index] <= capacity
        ]
        return min(search(item_index + 1, tuple(sorted(option))) for option in options)

    return search(0, ())


def assert_all_items_packed(packing, counts: Counter, capacity: int) -> None:
    packed = Counter()
    for pattern, num_bins in packing:
        assert sum(length * count for length, count in pattern) <= capacity
        for length, count in pattern:
            packed[length] += count * num_bins
    assert packed == counts


def test_solver_finds_optimum_where_best_fit_does_not():
    improved_count = 0
    for seed in range(400):
        rng = Random(seed)
        low, high = rng.choice([(1, 30), (6, 15), (4, 18)])
        lengths = sorted((rng.randint(low, high) for _ in range(10)), reverse=True)
        counts = Counter(lengths)
        (packing, lower_bound), greedy = solve_bin_packing(
            counts, 30, None
        ), best_fit_decreasing(counts, 30)
        assert_all_items_packed(packing, counts, 30)
        assert_all_items_packed(greedy, counts, 30)
        assert (
            count_bins(packing) == optimal_bin_count(lengths, 30) == lower_bound
        ), lengths
        assert solve_bin_packing(counts, 30, 0).lower_bound <= lower_bound
        improved_count += count_bins(packing) < count_bins(greedy)
    assert improved_count >= 10


@pytest.mark.parametrize("steps", [0, 20_000])
def test_packs_billions_of_items_regardless_of_step_limit(steps):
    rng = Random(3)
    counts = Counter({length: rng.randint(0, 10**9) for length in range(20, 129)})
    packing, lower_bound = solve_bin_packing(counts, 128, steps)
    assert_all_items_packed(packing, counts, 128)
    assert (
        lower_bound
        <= count_bins(packing)
        <= count_bins(best_fit_decreasing(counts, 128))
    )


def test_documents_round_trip_through_packed_sequences(spark, encode):
    rng = Random(4)
    corpus = [(n, random_text(rng, rng.randint(1, 60))) for n in range(60)]
    corpus.append((60, "a" + " a" * 62))
    packed_df = pack_pieces(chunk_documents(documents(spark, corpus), 64), 64)
    sequences = dict(rows(assemble_sequences(packed_df), "sequence_id", "token_ids"))
    restored = defaultdict(list)
    columns = ["doc_id", "piece", "start", "length", "sequence_id", "offset"]
    for doc_id, piece, start, length, sequence_id, offset in sorted(
        rows(packed_df, *columns)
    ):
        assert start == len(restored[doc_id]) and (piece == 0 or length == 64)
        restored[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[offset:][
            :length
        ].tolist()
    assert restored == {doc_id: encode(text) for doc_id, text in corpus}
    assert max(map(len, sequences.values())) == 4 * 64
    assert len(sequences) <= sum(map(len, restored.values())) // 64 + 3


def test_packs_all_edge_case_rows_without_gaps(spark, encode):
    corpus = make_edge_case_rows(long_words=5000)
    plan = build_packing_plan(
        with_conflicting_columns(documents(spark, corpus))
    ).collect()
    expected = Counter(
        (doc_id, zlib.crc32(np.array(ids[max(end - 1024, 0) : end], "<u4").tobytes()))
        for doc_id, ids in ((doc_id, encode(text)) for doc_id, text in corpus)
        for end in range(len(ids), 0, -1024)
    )
    assert Counter((piece.doc_id, piece.ids_crc32) for piece in plan) == expected
    sequence_lengths = Counter()
    for piece in sorted(plan, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) == 1024


def test_empty_input_returns_no_pieces_and_oversized_piece_raises(spark):
    assert build_packing_plan(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="length"):
        pack_pieces(
            create_local_dataframe(
                spark, [(1, 0, 9)], "doc_id long, piece int, length long"
            ),
            8,
        )
