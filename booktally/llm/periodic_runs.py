"""Detect periodic runs (looping text), as produced by degenerate generation and padded pages.

A run with period q matches itself at a lag of q words, forming a diagonal in the text's dot plot.
The thresholds guarantee a minimum match length, so seeding with equal k-grams of that length finds
every run. Each seed is extended in both directions by comparing the actual words. Tracking the
covered range per lag lets the search skip the remaining seeds on the same diagonal.

Pairing all occurrences of a k-gram would be quadratic for a long run. However, a k-gram that spans
a full period next occurs exactly one period later, so for lags up to k only consecutive
occurrences are paired. Longer lags guarantee longer matches and are seeded by doubling k.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.llm.arrays import lengths_to_offsets, mix64
from booktally.llm.batches import with_text_udf_columns

MIN_WORDS = 24
MIN_PERIODS = 3
_RESULTS = "runs array<struct<start:long,length:long,period:long>>, collapsed string"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def find_periodic_runs(
    documents: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS
) -> DataFrame:
    """Add each text's periodic ``runs``, sorted by start then period, and its ``collapsed`` text.

    Words are split on ASCII whitespace, indexed from 0 and compared exactly. Each run has a
    ``start``, a ``length`` and its smallest ``period``. It spans at least ``min_words`` words and
    ``min_periods`` periods, and cannot be extended in either direction. Runs may overlap and nest.
    ``collapsed`` drops the words after each run's first period and joins the rest with one space.

    Null, empty or blank text yields no runs and an empty ``collapsed``. Texts are never truncated.
    All rows (including duplicates and rows without an id) and other columns are preserved, with no
    shuffle. Output columns overwrite columns of the same name. Empty input yields empty output.
    """
    if min_periods < 3 or min_words < 1:
        raise ValueError("A run needs at least 3 periods and 1 word.")
    search_batch = partial(_search_texts, min_words=min_words, min_periods=min_periods)
    return with_text_udf_columns(documents, search_batch, _RESULTS)


def most_repetitive_run(runs: Column) -> Column:
    """Return the run with the highest exact length/period ratio (first on ties), or null if none."""

    def pick_more_repetitive(best: Column, run: Column) -> Column:
        is_more_repetitive = (
            run["length"] * best["period"] > best["length"] * run["period"]
        )
        return F.when(is_more_repetitive, run).otherwise(best)

    return F.aggregate(runs, F.get(runs, 0), pick_more_repetitive)


def find_runs_in_sequence(
    word_ids: np.ndarray, min_words: int, min_periods: int
) -> list[tuple[int, int, int]]:
    """Return sorted ``(start, length, period)`` tuples for all runs in a sequence of word ids."""
    min_overlap = min(
        max(min_words, min_periods * lag) - lag for lag in range(1, min_words + 1)
    )
    runs, end_by_lag = [], {}
    for pos, lag in _find_seeds(word_ids, min_overlap):
        if pos < end_by_lag.get(lag, 0):
            continue
        start = pos - _common_prefix(word_ids[:pos][::-1], word_ids[: pos + lag][::-1])
        end_by_lag[lag] = pos + _common_prefix(word_ids[pos:], word_ids[pos + lag :])
        length = end_by_lag[lag] + lag - start
        if length >= max(min_words, min_periods * lag):
            runs.append((start, length, lag))
    return sorted(runs)


def _search_texts(texts: pa.Array, min_words: int, min_periods: int) -> dict:
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word)
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
    # Include the text index in each word id so seeds and extensions never cross text boundaries.
    word_ids = (text_indices << 32) | words.dictionary_encode().indices.to_numpy()

    batch_runs = find_runs_in_sequence(word_ids, min_words, min_periods)
    starts, lengths, periods = np.array(batch_runs, np.int64).reshape(-1, 3).T
    runs = pa.StructArray.from_arrays(
        [starts - offsets[text_indices[starts]], lengths, periods],
        ["start", "length", "period"],
    )
    bincount = partial(np.bincount, minlength=len(word_ids) + 1)
    keep_mask = (
        np.cumsum(bincount(starts + periods) - bincount(starts + lengths))[:-1] == 0
    )
    retained_words = pa.ListArray.from_arrays(
        lengths_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    return {
        "runs": pa.ListArray.from_arrays(np.searchsorted(starts, offsets), runs),
        "collapsed": pc.binary_join(retained_words, pa.scalar(" ", words.type)),
    }


def _find_seeds(word_ids: np.ndarray, width: int) -> Iterator[tuple[int, int]]:
    """Yield ``(position, lag)`` for k-grams that next occur within k words, ascending per lag."""
    num_grams = max(len(word_ids) - width + 1, 0)
    word_hashes = mix64(word_ids.astype(np.uint64) + _BASE)
    gram_hashes = np.zeros(num_grams, np.uint64)
    for shift in range(width):
        gram_hashes *= _BASE
        gram_hashes += word_hashes[shift : shift + num_grams]
    positions = np.arange(num_grams)
    max_searched_lag = 0
    while len(positions):
        sorted_positions = positions[np.argsort(gram_hashes[positions], kind="stable")]
        pairs = np.flatnonzero(np.diff(gram_hashes[sorted_positions]) == 0)
        earlier = sorted_positions[pairs]
        later = sorted_positions[pairs + 1]
        lags = np.zeros(num_grams, np.int32)
        lags[earlier] = later - earlier
        seeds = np.flatnonzero((lags > max_searched_lag) & (lags <= width))
        yield from zip(memoryview(seeds), memoryview(lags[seeds]))

        # A 2k-gram can repeat only if both of its k-gram halves repeat.
        is_repeated = lags > 0
        is_repeated[later] = True
        positions = np.flatnonzero(is_repeated[:-width] & is_repeated[width:])
        gram_hashes[positions] = (
            mix64(gram_hashes[positions]) + gram_hashes[positions + width]
        )
        max_searched_lag, width = width, 2 * width


def _common_prefix(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length. Chunks grow geometrically, so cost is linear in the result."""
    size, offset = min(len(left), len(right)), 0
    while offset < size:
        end = min(4 * offset + 64, size)
        mismatches = left[offset:end] != right[offset:end]
        if mismatches.any():
            return offset + int(mismatches.argmax())
        offset = end
    return size
