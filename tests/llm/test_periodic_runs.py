"""Tests for periodic run detection, checked against a brute-force scan of every period."""

from __future__ import annotations

from itertools import groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from booktally.llm import periodic_runs as module
from booktally.llm.periodic_runs import (
    find_periodic_runs,
    most_repetitive_run,
    find_runs_in_sequence,
)
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def reference_runs(
    words: list, min_words: int = 24, min_periods: int = 3
) -> list[tuple]:
    runs = []
    for period in range(1, len(words) // min_periods + 1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_length = len(list(group))
            if is_match and group_length + period >= max(
                min_words, min_periods * period
            ):
                run = words[start : start + group_length + period]
                if all(
                    run[shorter_period:] != run[:-shorter_period]
                    for shorter_period in range(1, period)
                ):
                    runs.append((start, len(run), period))
            start += group_length
    return sorted(runs)


def reference_collapse(words: list[str], runs: list[tuple]) -> str:
    dropped = {
        n
        for start, length, period in runs
        for n in range(start + period, start + length)
    }
    return " ".join(word for n, word in enumerate(words) if n not in dropped)


def split_words(text: str | None) -> list[str]:
    return [word.decode() for word in (text or "").encode().split()]


def generate_nested_repeats(rng: Random, depth: int = 3) -> list[int]:
    """Generate nested repeats over a three-symbol alphabet, truncated to a random length."""
    if depth == 0:
        return rng.choices(range(3), k=rng.randint(1, 3))
    unit = generate_nested_repeats(rng, depth - 1) + generate_nested_repeats(
        rng, rng.randrange(depth)
    )
    return (unit * 30)[: rng.randint(len(unit), max(4 * len(unit), 30))]


def fibonacci_word(length: int) -> list[int]:
    previous, word = [0], [0, 1]
    while len(word) < length:
        previous, word = word, word + previous
    return word[:length]


def collect_runs(df) -> list[tuple]:
    result_rows = rows(find_periodic_runs(df), "doc_id", "runs", "collapsed")
    return [
        (doc_id, [tuple(run.values()) for run in runs], text)
        for doc_id, runs, text in result_rows
    ]


@settings(max_examples=150, deadline=None, derandomize=True)
@given(
    st.integers(0, 10**6), st.sampled_from([(24, 3), (24, 3), (1, 3), (7, 4), (50, 3)])
)
def test_nested_repeats_match_reference(seed, thresholds):
    ids = generate_nested_repeats(Random(seed))
    assert find_runs_in_sequence(np.array(ids), *thresholds) == reference_runs(
        ids, *thresholds
    )


@pytest.mark.parametrize(
    "ids",
    [
        fibonacci_word(900),
        [n.bit_count() % 2 for n in range(2048)],
        # Every 16-word window also occurs less than one period earlier.
        ([0] * 20 + [1] + [0] * 21 + [1]) * 3,
    ],
)
def test_adversarial_sequences_match_reference(ids):
    assert find_runs_in_sequence(np.array(ids), 24, 3) == reference_runs(ids)


@pytest.mark.parametrize("period", [1, 7, 8, 9, 16, 17, 32, 33, 500])
def test_minimum_run_length_is_inclusive(period):
    min_length = max(24, 3 * period)
    for length, expected in [
        (min_length, [(1, min_length, period)]),
        (min_length - 1, []),
    ]:
        ids = np.array([1000, *(np.arange(length) % period), 1001])
        assert find_runs_in_sequence(ids, 24, 3) == expected


def test_extends_each_diagonal_once_regardless_of_seed_count(monkeypatch):
    calls = []
    original_common_prefix = module._common_prefix
    monkeypatch.setattr(
        module,
        "_common_prefix",
        lambda *args: calls.append(1) or original_common_prefix(*args),
    )
    assert find_runs_in_sequence(np.arange(100_000) % 5, 24, 3) == [(0, 100_000, 5)]
    assert len(calls) == 2


def test_documents_and_edge_case_rows_match_reference(spark):
    rng = Random(5)
    separators = [" ", "\n", "\t \r", "\x0b", "\x0c"]
    repetitive_texts = [
        "".join(
            ["a", "A", "é\xa0x"][n] + rng.choice(separators)
            for n in generate_nested_repeats(rng, 2)
        )
        for _ in range(60)
    ]
    # The adjacent duplicate texts would form a run only if matched across document boundaries.
    texts = [
        *repetitive_texts,
        "ab " * 20,
        "ab " * 20,
        *[random_text(Random(0), 20)] * 4,
    ]
    input_rows = [*enumerate(texts), *make_edge_case_rows(long_words=900)]
    input_df = with_conflicting_columns(documents(spark, input_rows)).withColumn(
        "runs", F.lit(1)
    )
    expected = [
        (doc_id, runs, reference_collapse(words, runs))
        for doc_id, text in input_rows
        for words in [split_words(text)]
        for runs in [reference_runs(words)]
    ]
    assert_same_rows(collect_runs(input_df.coalesce(1)), expected)
    assert set(CONFLICTING_COLUMNS) < set(find_periodic_runs(input_df).columns)
    assert collect_runs(documents(spark, [])) == []
    assert collect_runs(documents(spark, [(1, None)])) == [(1, [], "")]


def test_searches_long_text_without_truncation(spark):
    passage = " ".join(f"w{number}" for number in range(100_000))
    text = f"{passage} " * 3 + "la " * 400_000 + "end"
    assert collect_runs(documents(spark, [(1, text)])) == [
        (1, [(0, 300_000, 100_000), (300_000, 400_000, 1)], f"{passage} la end")
    ]


def test_most_repetitive_run_returns_first_run_with_highest_exact_ratio(spark):
    texts = ["a b " * 30 + "c " * 30, "a b " * 30 + "c d " * 30 + "c", "a"]
    runs_df = find_periodic_runs(documents(spark, enumerate(texts)))
    top_run_df = runs_df.select("doc_id", most_repetitive_run(F.col("runs"))["start"])
    assert dict(rows(top_run_df)) == {0: 0, 1: 60, 2: None}


def test_rejects_min_periods_below_three(spark):
    with pytest.raises(ValueError):
        find_periodic_runs(documents(spark, []), min_periods=2)
