"""Tests for SimHash and the Gray-order index, checked against a Python reference and all-pairs comparison."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from booktally.frames import create_local_dataframe
from booktally.llm.gray_index import find_spanning_edges, with_gray_rank
from booktally.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def to_signed_int64(code: int) -> int:
    return code - (code >> 63 << 64)


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    set_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in set_bits))


def find_pairs_within_radius(codes: list[int], radius: int) -> list[tuple[int, int]]:
    values = np.array(codes).view(np.uint64)
    index_pairs = np.argwhere(np.bitwise_count(values[:, None] ^ values) <= radius)
    return [(codes[i], codes[j]) for i, j in index_pairs]


def find_connected_components(
    codes: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    parents = dict(zip(codes, codes))

    def find_root(code: int) -> int:
        while parents[code] != code:
            parents[code] = code = parents[parents[code]]
        return code

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {code: find_root(code) for code in codes}


def test_consecutive_gray_ranks_have_codes_one_bit_apart(spark):
    codes = [
        to_signed_int64(rank ^ rank >> 1) for rank in range(2**63 - 20, 2**63 + 20)
    ]
    ranked_df = with_gray_rank(
        create_local_dataframe(spark, zip(sorted(codes)), "code long")
    )
    assert [code for _, code in sorted(rows(ranked_df, "gray_rank", "code"))] == codes


@pytest.mark.parametrize(
    ("radius", "page_size"), [(3, 8192), (3, 150), (4, 700), (1, 700)]
)
def test_index_components_match_all_pairs_comparison(spark, radius, page_size):
    rng = Random(radius)
    codes = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(600))]
    for _ in range(1000):
        flipped_bits = rng.sample(range(64), rng.randint(1, 5))
        codes.append(rng.choice(codes) ^ sum(1 << bit for bit in flipped_bits))
    dense_cluster = [codes[5] ^ rng.getrandbits(12) << 26 for _ in range(800)]
    codes = sorted({to_signed_int64(code) for code in codes + dense_cluster})
    edges = rows(
        find_spanning_edges(
            create_local_dataframe(spark, zip(codes), "code long"), radius, page_size
        )
    )
    assert find_connected_components(codes, edges) == find_connected_components(
        codes, find_pairs_within_radius(codes, radius)
    )
    assert len(edges) < 8 * len(codes)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    rng = Random(2)
    texts = [random_text(rng, 400) for _ in range(8)] + [
        "Two words",
        "two\x0bWORDS",
        "É b",
        "é b",
    ]
    for _ in range(40):
        texts.append(f"{rng.choice(texts)} {random_text(rng, 2)}")
    return [
        *enumerate(texts + texts[:3]),
        (None, texts[0]),
        *make_edge_case_rows(long_words=33_000),
    ]


@pytest.fixture(scope="module")
def expected(corpus) -> list[tuple]:
    """Return the expected (doc_id, fingerprint, group) for each row."""
    codes = [fingerprint(text) for _, text in corpus]
    groups = find_connected_components(codes, find_pairs_within_radius(codes, 3))
    return [(doc_id, code, groups[code]) for (doc_id, _), code in zip(corpus, codes)]


def min_id_per_group(expected: list[tuple]) -> dict[int, int | None]:
    return {
        group: min(
            (
                doc_id
                for doc_id, _, doc_group in expected
                if doc_group == group and doc_id is not None
            ),
            default=None,
        )
        for _, _, group in expected
    }


def test_near_duplicate_groups_match_reference(spark, corpus, expected):
    result_df = find_near_duplicate_groups(
        with_conflicting_columns(documents(spark, corpus))
    )
    component_ids = min_id_per_group(expected)
    assert len(component_ids) < len({code for _, code, _ in expected})
    assert Counter(rows(result_df, "doc_id", "fingerprint", "component_id")) == Counter(
        (doc_id, code, component_ids[group]) for doc_id, code, group in expected
    )


def test_deduplication_keeps_one_row_per_group(spark, corpus, expected):
    input_df = with_conflicting_columns(documents(spark, corpus))
    deduplicated_df = drop_near_duplicates(input_df)
    assert deduplicated_df.columns == input_df.columns
    assert Counter(doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")) == Counter(
        min_id_per_group(expected).values()
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
