"""Test benchmark leak detection against a brute-force sliding-window search."""

from __future__ import annotations

import math
import re
from collections import Counter
from random import Random

import numpy as np
import pytest

from booktally.frames import create_local_dataframe
from booktally.llm.decontamination import HammingIndex, drop_contaminated, find_leaks
from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)

TEMPLATE = "Which of the following statements about this is true?"


def benchmark(spark, items):
    return create_local_dataframe(spark, items, "item_id long, text string")


def shingles(text: str) -> list[tuple]:
    words = re.findall(r"[^\W_]+", text.casefold())
    return list(zip(*(words[offset:] for offset in range(5))))


def brute_force_contamination(
    corpus: list[tuple], items: list[tuple]
) -> dict[tuple, float]:
    item_frequency = Counter(
        shingle for _, text in items for shingle in set(shingles(text))
    )
    similarities = {}
    for item_id, item_shingles in (
        (item_id, Counter(shingles(text))) for item_id, text in items
    ):
        weights = {
            shingle: 1 / (1 + math.log(item_frequency[shingle]))
            for shingle in item_shingles
        }
        for doc_id, doc_shingles in (
            (doc_id, shingles(text)) for doc_id, text in corpus
        ):
            doc_shingles += range(item_shingles.total() - len(doc_shingles))
            for start in (
                range(len(doc_shingles) - item_shingles.total() + 1)
                if item_shingles.keys() & doc_shingles
                else ()
            ):
                window = Counter(doc_shingles[start : start + item_shingles.total()])
                intersection, union = (
                    sum(
                        weights.get(shingle, 1) * count
                        for shingle, count in multiset.items()
                    )
                    for multiset in (window & item_shingles, window | item_shingles)
                )
                if intersection / union >= max(
                    0.8, similarities.get((doc_id, item_id), 0)
                ):
                    similarities[doc_id, item_id] = intersection / union
    return similarities


@pytest.mark.parametrize("radius", [0, 3, 10, 19])
def test_hamming_index_finds_all_neighbors_within_radius(radius):
    rng = np.random.default_rng(radius)
    entries = rng.integers(0, 2**64, 400, np.uint64)
    bit_flips = np.packbits(rng.random((400, 64)) < radius / 64).view(np.uint64)
    queries = entries ^ bit_flips
    query_indices, entry_indices, _ = HammingIndex(entries, radius).within_radius(
        queries
    )
    expected = np.argwhere(np.bitwise_count(queries[:, None] ^ entries) <= radius)
    assert len(expected) > 150 and np.array_equal(
        np.stack([query_indices, entry_indices], axis=1), expected
    )


@pytest.mark.parametrize("block_shingles", [10**6, 300])
def test_find_leaks_matches_brute_force(spark, block_shingles):
    rng = Random(7)
    items = [(n, random_text(rng, rng.randint(5, 90))) for n in range(8)]
    items += [(n, f"{TEMPLATE} {random_text(rng, 12)} straße") for n in range(8, 12)]
    texts = [
        random_text(rng, 50),
        f"{TEMPLATE} {random_text(rng, 30)}",
        f"{items[0][1]}\n{items[9][1]}",
    ]
    for _, item_text in items:
        words = item_text.split()
        variants = [
            words,
            [f"{word.upper()}!!" for word in words],
            words[: len(words) // 2],
        ]
        for num_edits in (1, 2):
            edit_positions = rng.sample(range(len(words)), num_edits)
            variants.append(
                [
                    "edit" if n in edit_positions else word
                    for n, word in enumerate(words)
                ]
            )
        texts += [
            " ".join([random_text(rng, 15), *variant, random_text(rng, 9)])
            for variant in variants
        ]
        texts += [item_text, " ".join(words[:-1])]
    corpus = list(enumerate(texts))

    leaks = find_leaks(
        documents(spark, corpus), benchmark(spark, items), block_shingles=block_shingles
    )
    leaks = dict(rows(leaks, "doc_id", "leaks"))
    similarities = {
        (n, leak["item_id"]): leak["similarity"] for n in leaks for leak in leaks[n]
    }
    assert similarities == pytest.approx(brute_force_contamination(corpus, items))
    assert min(similarities.values()) < 0.9 and not leaks[0] and not leaks[1]
    assert [leak["item_id"] for leak in leaks[2]] == [0, 9]
    assert (leaks[3][0]["first_word"], leaks[3][0]["distance"]) == (15, 0)


def test_keeps_edge_case_rows_and_drops_long_document_with_trailing_leak(spark):
    rng = Random(8)
    item_text = random_text(rng, 20)
    items = [
        (1, item_text),
        (2, item_text),
        (None, random_text(rng, 9)),
        (3, None),
        (4, ""),
        (5, "?"),
    ]
    corpus = [
        *make_edge_case_rows(),
        (1, f"{random_text(rng, 60_000)} {item_text}"),
        (None, items[2][1]),
    ]
    input_df = with_conflicting_columns(documents(spark, corpus))
    clean_df = drop_contaminated(
        input_df, with_conflicting_columns(benchmark(spark, items))
    )
    assert clean_df.columns == input_df.columns
    assert Counter(rows(clean_df, "doc_id", "text", "leaks")) == Counter(
        (*row, "mine") for row in make_edge_case_rows()
    )


def test_finds_short_items_and_items_without_whitespace(spark):
    rng = Random(9)
    question = "中国最长的河流是哪一条？"
    items = [(1, question), (2, "Who wrote Moby Dick?"), (3, "Yes"), (4, "長江")]
    expected = {
        f"{random_text(rng, 9)} who wrote MOBY DICK {random_text(rng, 9)}": [2],
        f"Who wrote Moby Dick? 老师问：{question}我不知道。": [1, 2],
        "Who wrote Moby? Yes, 长江, 長江.": [],
        "YES!": [3],
        "長江": [4],
    }
    leaks_df = find_leaks(
        documents(spark, enumerate(expected)), benchmark(spark, items)
    )
    assert dict(rows(leaks_df, "text", "leaks.item_id")) == expected


def test_empty_tables(spark):
    corpus, items = [(1, TEMPLATE)], [(1, TEMPLATE)]
    assert rows(find_leaks(documents(spark, corpus), benchmark(spark, []))) == [
        (1, TEMPLATE, [])
    ]
    assert find_leaks(documents(spark, []), benchmark(spark, items)).collect() == []
