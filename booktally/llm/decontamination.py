"""Detect benchmark contamination in training documents using sliding-window SimHash.

A window the length of a benchmark item slides over each text. Its SimHash is looked up in a
multi-index hash table (Norouzi, Punjani and Fleet, 2012), which returns every item within the
Hamming radius. Each candidate is then verified by exact weighted Jaccard similarity over shingles.

A window's similarity is bounded by the fraction of its shingles that occur in items of the same
size. Windows whose bound is below the threshold are pruned before fingerprinting, which does not
affect the results.

The corpus is never shuffled: the benchmark is broadcast in blocks of bounded size.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.llm.arrays import (
    HashLookup,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    mix64,
)
from booktally.llm.batches import share, unique_column_name, with_text_udf_columns
from booktally.llm.skew import with_group_aggregates, with_exclusive_prefix_sum
from booktally.llm.words import TokenizedTexts
from booktally.scaling.execution import materialize

_LEAKS_SCHEMA = (
    "array<struct<item_id: long, first_word: long, distance: int, similarity: double>>"
)
_BLOCKS, _BLOCK_BITS = 4, 16
_WINDOW_BATCH_SIZE = 64
# Scripts that are written without spaces between words.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching a text window to a benchmark item.

    Fingerprints of texts with similarity 0.8 differ in about 10 of 64 bits, and in more than 19
    about 0.1% of the time. Any text may contain a word or two by chance, so an item with fewer than
    ``telling_words`` words only matches a text that has no other words.
    """

    shingle_words: int = 5
    radius: int = 19
    min_similarity: float = 0.8
    telling_words: int = 3


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    *,
    block_shingles: int = 1_000_000,
) -> DataFrame:
    """Add a ``leaks`` column with the ``benchmark`` items (``item_id``, ``text``) in each text.

    Leaks are sorted by ``item_id``. Each has the ``first_word`` (0-based), Hamming ``distance`` and
    ``similarity`` of the item's best window, with ties going to the earliest. Case, punctuation and
    whitespace are ignored. A shingle shared by n items has weight ``1 / (1 + ln n)``, which
    downweights templates; a shingle absent from the item has weight 1. A text shorter than an item
    is treated as one window, padded with non-matching shingles.

    All rows and columns are preserved, including duplicate rows, but an existing ``leaks`` column
    is replaced. Texts are searched in full. Null and empty texts have no leaks, and an empty
    benchmark produces none. Items with identical words are deduplicated, keeping the smallest id.
    An item shorter than a shingle becomes a single narrower shingle, and in scripts without spaces
    each character is a word. The corpus is scanned once per ``block_shingles`` benchmark shingles.
    """
    items = with_exclusive_prefix_sum(
        _build_weighted_items(benchmark, config.shingle_words),
        ["item_id", "key"],
        "size",
        "before",
    )
    items = materialize(
        items.withColumn("block", F.expr(f"before div {block_shingles}"))
    )
    blocks = sorted(block for (block,) in items.select("block").distinct().collect())

    result = documents.withColumn("leaks", F.array().cast(_LEAKS_SCHEMA))
    temp_col = unique_column_name(result)
    for block in blocks:
        if block != blocks[0]:
            # Materialize between passes so executors hold only one block at a time.
            result = materialize(result)
        block_items = items.where(F.col("block") == block).toArrow()
        widths = block_items["width"].unique()
        indexes = [
            BenchmarkIndex(block_items.filter(pc.field("width") == width), config)
            for width in widths
        ]
        search = partial(
            _search_indexes,
            indexes=share(documents.sparkSession, indexes),
            name=temp_col,
        )
        result = with_text_udf_columns(result, search, f"{temp_col} {_LEAKS_SCHEMA}")
        result = result.withColumn(
            "leaks", F.sort_array(F.concat("leaks", temp_col))
        ).drop(temp_col)
    return result


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows in which ``find_leaks`` finds no leaks, with their columns unchanged."""
    wrapped = documents.select("text", F.struct("*").alias("row"))
    return (
        find_leaks(wrapped, benchmark, config)
        .where(F.size("leaks") == 0)
        .select("row.*")
    )


def _build_weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return distinct items with shingle count (``size``), ``width`` and weighted ``shingles``."""

    def compute_shingles(texts: pa.Array) -> dict:
        words = _words(texts)
        widths = np.diff(words.bounds).clip(1, shingle_words).tolist()
        by_width = {}
        for width in set(widths):
            shingles, offsets = words.shingles(width)
            by_width[width] = np.split(shingles.view(np.int64), offsets[1:])
        return {
            "width": widths,
            "hashes": [by_width[width][i] for i, width in enumerate(widths)],
        }

    items = benchmark.select("item_id", "text")
    occurrences = materialize(
        with_text_udf_columns(items, compute_shingles, "width int, hashes array<long>")
        .groupBy("width", "hashes")
        .agg(F.min("item_id").cast("long").alias("item_id"))
        .withColumn("key", F.xxhash64("hashes"))
        .withColumn("hash", F.explode("hashes"))
        .groupBy("item_id", "key", "width", "hash")
        .agg(F.count("*").alias("times"))
    )
    weight = (1 / (1 + F.ln("items"))).alias("weight")
    return (
        with_group_aggregates(
            occurrences, ["hash"], {"items": (F.sum, F.lit(1))}, spread_by=["key"]
        )
        .groupBy("item_id", "key", "width")
        .agg(
            F.sum("times").alias("size"),
            F.sort_array(F.collect_list(F.struct("hash", "times", weight))).alias(
                "shingles"
            ),
        )
    )


def _words(texts: pa.Array) -> TokenizedTexts:
    spaced = pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
    return TokenizedTexts([text.casefold() for text in spaced.to_pylist()])


def _search_indexes(texts: pa.Array, indexes: Broadcast, name: str) -> dict:
    words = _words(texts)
    leaks_by_index = (index.leaks(words) for index in indexes.value)
    return {name: [list(chain(*text_leaks)) for text_leaks in zip(*leaks_by_index)]}


def compute_window_fingerprints(shingles: np.ndarray, size: int) -> np.ndarray:
    """Compute the SimHash of each window of ``size`` shingle hashes using per-bit prefix sums."""
    bits = np.unpackbits(shingles.view(np.uint8)).reshape(-1, 64)
    counts = np.zeros((len(shingles) + 1, 64), np.int32)
    np.cumsum(bits, axis=0, out=counts[1:])
    return np.packbits(2 * (counts[size:] - counts[:-size]) > size).view(np.uint64)


class HammingIndex:
    """Multi-index hash table for Hamming radius search, with one table per block of bits.

    Two fingerprints within the radius differ by at most ``radius // 4`` bits in at least one of
    their four blocks, so probing each block up to that distance gives no false negatives.
    """

    def __init__(self, fingerprints: np.ndarray, radius: int) -> None:
        self._fingerprints = fingerprints
        self._radius = radius
        buckets = self._buckets(fingerprints).ravel()
        self._entries = np.argsort(buckets, kind="stable") // _BLOCKS
        self._bounds = lengths_to_offsets(
            np.bincount(buckets, minlength=_BLOCKS << _BLOCK_BITS)
        )
        self._occupied = np.diff(self._bounds) > 0
        popcounts = np.bitwise_count(np.arange(1 << _BLOCK_BITS))
        self._flips = np.flatnonzero(popcounts <= radius // _BLOCKS)

    def within_radius(
        self, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, entry indices and distances of all matches, sorted by index."""
        probes = (self._buckets(queries)[:, :, None] ^ self._flips).reshape(
            len(queries), -1
        )
        query_idx, probe_idx = np.nonzero(self._occupied[probes])
        buckets = probes[query_idx, probe_idx]
        starts = self._bounds[buckets]
        ends = self._bounds[buckets + 1]
        query_idx = np.repeat(query_idx, ends - starts)
        entry_idx = self._entries[concat_ranges(starts, ends)]
        distances = np.bitwise_count(queries[query_idx] ^ self._fingerprints[entry_idx])
        matches = np.flatnonzero(distances <= self._radius)
        pair_keys = query_idx[matches] * len(self._fingerprints) + entry_idx[matches]
        unique_matches = matches[np.unique(pair_keys, return_index=True)[1]]
        return (
            query_idx[unique_matches],
            entry_idx[unique_matches],
            distances[unique_matches],
        )

    @staticmethod
    def _buckets(fingerprints: np.ndarray) -> np.ndarray:
        blocks = fingerprints.view(np.uint16).reshape(-1, _BLOCKS)
        return blocks + (np.arange(_BLOCKS) << _BLOCK_BITS)


class BenchmarkIndex:
    """Search index over the benchmark items of one block and one shingle width."""

    def __init__(self, items: pa.Table, config: MatchConfig) -> None:
        items = items.sort_by("before")
        self._matching = config
        self._width = items["width"][0].as_py()
        self._ids = items["item_id"].to_pylist()
        self._sizes = items["size"].to_numpy()
        shingles = items["shingles"].combine_chunks()
        self._bounds = lengths_to_offsets(shingles.value_lengths().to_numpy())
        hashes, self._times, self._weights = (
            field.to_numpy() for field in shingles.flatten().flatten()
        )
        self._hashes = hashes.view(np.uint64)

        item_hashes = np.split(
            np.repeat(self._hashes, self._times), np.cumsum(self._sizes)[:-1]
        )
        fingerprints = np.concatenate(
            [compute_window_fingerprints(item, len(item)) for item in item_hashes]
        )
        self._hamming = HammingIndex(fingerprints, config.radius)

        # Inverted index from each distinct shingle to the sizes of the items that contain it.
        unique_hashes, shingle_ids = np.unique(self._hashes, return_inverse=True)
        postings = np.unique(
            shingle_ids << 32
            | self._sizes[lengths_to_segment_ids(np.diff(self._bounds))]
        )
        self._known = HashLookup(unique_hashes)
        self._use_sizes = postings & 0xFFFFFFFF
        self._use_bounds = lengths_to_offsets(np.bincount(postings >> 32))

    def leaks(self, words: TokenizedTexts) -> list[list[tuple]]:
        """Return, for each text, the best-matching window for every item it contains."""
        shingles, offsets = words.shingles(self._width)
        positions, shingle_ids = self._known.find(shingles)
        hit_offsets = np.searchsorted(positions, offsets)
        is_candidate = np.diff(hit_offsets) >= self._hits_needed(self._sizes.min())
        if self._width < min(
            self._matching.telling_words, self._matching.shingle_words
        ):
            is_candidate &= np.diff(words.bounds) == self._width
        leaks: list[list[tuple]] = [[] for _ in is_candidate]
        for i in np.flatnonzero(is_candidate):
            hits = slice(*hit_offsets[i : i + 2])
            text_shingles = shingles[offsets[i] : offsets[i + 1]]
            leaks[i] = self._leaks_in(
                text_shingles, positions[hits] - offsets[i], shingle_ids[hits]
            )
        return leaks

    def _leaks_in(
        self, shingles: np.ndarray, positions: np.ndarray, shingle_ids: np.ndarray
    ) -> list[tuple]:
        best: dict[int, tuple] = {}
        for size, batch_start, count in self._promising_windows(
            len(shingles), positions, shingle_ids
        ):
            segment = shingles[batch_start : batch_start + count + size - 1]
            padding = mix64(np.arange(1, size - len(segment) + 1).astype(np.uint64))
            segment = np.concatenate([segment, padding])
            candidates = self._hamming.within_radius(
                compute_window_fingerprints(segment, size)
            )
            same_size = self._sizes[candidates[1]] == size
            for start, item_idx, distance in zip(
                *(column[same_size].tolist() for column in candidates)
            ):
                similarity = self._similarity(item_idx, segment[start : start + size])
                if similarity >= self._matching.min_similarity and (
                    item_idx not in best or similarity > best[item_idx][-1]
                ):
                    best[item_idx] = (
                        self._ids[item_idx],
                        batch_start + start,
                        distance,
                        similarity,
                    )
        return [best[item_idx] for item_idx in sorted(best)]

    def _promising_windows(
        self, length: int, positions: np.ndarray, shingle_ids: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield (size, start, count) batches of adjacent windows that may reach the threshold."""
        starts = self._use_bounds[shingle_ids]
        ends = self._use_bounds[shingle_ids + 1]
        positions = np.repeat(positions, ends - starts)
        sizes = self._use_sizes[concat_ranges(starts, ends)]
        for size, total_hits in zip(
            *(arr.tolist() for arr in np.unique(sizes, return_counts=True))
        ):
            if total_hits < self._hits_needed(size):
                continue
            cum_hits = lengths_to_offsets(
                np.bincount(positions[sizes == size], minlength=max(length, size))
            )
            is_candidate = cum_hits[size:] - cum_hits[:-size] >= self._hits_needed(size)
            run_bounds = np.flatnonzero(
                np.diff(is_candidate, prepend=False, append=False)
            )
            for run_start, run_end in run_bounds.reshape(-1, 2).tolist():
                for batch_start in range(run_start, run_end, _WINDOW_BATCH_SIZE):
                    yield size, batch_start, min(
                        run_end - batch_start, _WINDOW_BATCH_SIZE
                    )

    def _hits_needed(self, size: int) -> int:
        return math.ceil(self._matching.min_similarity * size - 1e-9)

    def _similarity(self, item_idx: int, window: np.ndarray) -> float:
        """Return the weighted Jaccard similarity of the item's and the window's shingles."""
        item_slice = slice(*self._bounds[item_idx : item_idx + 2])
        window_counts = Counter(window.tolist())
        counts = np.array(
            [window_counts[shingle] for shingle in self._hashes[item_slice].tolist()]
        )
        intersection = self._weights[item_slice] @ np.minimum(
            counts, self._times[item_slice]
        )
        union = self._weights[item_slice] @ np.maximum(counts, self._times[item_slice])
        return float(intersection / (union + (len(window) - counts.sum())))
