"""A unigram model with add-one smoothing, used as the baseline for language model scores.

Words are represented by 64-bit hashes. The vocabulary grows with the corpus, so it stays
distributed and only a bounded number of the most frequent words is broadcast. The remaining words
are joined to their counts, and none of them is a hot key.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.llm.arrays import hash_byte_ranges
from booktally.llm.batches import (
    share,
    split_batches,
    sanitize_text,
    with_text_udf_columns,
)
from booktally.llm.subwords import unpack_binary_array
from booktally.scaling.execution import materialize

_SPLIT_BATCH_BYTES = 2**18
_COUNT_BATCH_BYTES = 2**25
# The end-of-text token is the hash of the empty string, which is never a word.
_END_TOKEN = 0
_RESULT_COLUMNS = ("n_tokens", "n_known", "train_tokens", "base_score")


def count_tokens(documents: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``token``, including one end-of-text token per text.

    Texts are split on ASCII whitespace and ASCII letters are lower-cased. Every row is counted,
    and a null text contributes only its end-of-text token.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
            chunks = split_batches([batch], "text", _SPLIT_BATCH_BYTES)
            hashes = np.concatenate([_tokens(chunk["text"])[0] for chunk in chunks])
            tokens, counts = np.unique(hashes, return_counts=True)
            yield pa.record_batch({"token": tokens, "count": counts})

    texts_df = documents.select(sanitize_text().alias("text"))
    partial_counts_df = texts_df.mapInArrow(count_partition, "token long, count long")
    # Tasks have already pre-aggregated, so repartition first to skip Spark's map-side aggregation.
    return (
        partial_counts_df.repartition("token")
        .groupBy("token")
        .agg(F.sum("count").alias("count"))
    )


def compute_unigram_scores(
    documents: DataFrame, train_df: DataFrame, *, broadcast_words: int = 400_000
) -> DataFrame:
    """Replace ``text`` with unigram scores based on ``train_df``, preserving the other columns.

    ``base_score`` sums ``log10((c + 1) / (N + V + 1))`` over the text's ``n_tokens`` tokens, where
    c is a token's count, N (``train_tokens``) the sum of all counts and V the number of distinct
    tokens. ``n_known`` is the number of in-vocabulary tokens. Every row is scored, including
    duplicates and rows without an id. At most ``broadcast_words`` words are broadcast; this limit
    does not affect the results.
    """
    counts_df = materialize(count_tokens(train_df))
    total_tokens, vocab_size, frequent_tokens = _summarise_counts(
        counts_df, broadcast_words
    )
    passthrough_columns = documents.drop("text", *_RESULT_COLUMNS).columns
    row = F.struct("*")
    aliased_df = documents.select(
        "text",
        *(row[name].alias(f"kept_{i}") for i, name in enumerate(passthrough_columns)),
    )
    partial_scores_df = with_text_udf_columns(
        aliased_df,
        partial(
            _lookup_tokens, frequent=share(documents.sparkSession, frequent_tokens)
        ),
        "n_tokens long, known long, logarithms double, rare array<long>",
        slice_bytes=_SPLIT_BATCH_BYTES,
    )
    keyed_df = materialize(
        partial_scores_df.drop("text").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    rare_scores_df = (
        keyed_df.select("row", F.explode("rare").alias("token"))
        .join(counts_df.hint("shuffle_hash"), "token")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") + 1)).alias("rare_logarithms"),
        )
    )
    log_count_sum = F.col("logarithms") + F.coalesce("rare_logarithms", F.lit(0.0))
    return keyed_df.join(rare_scores_df, "row", "left").select(
        *(F.col(f"kept_{i}").alias(name) for i, name in enumerate(passthrough_columns)),
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total_tokens).cast("long").alias("train_tokens"),
        (
            log_count_sum
            - F.col("n_tokens") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def _summarise_counts(
    counts: DataFrame, broadcast_words: int
) -> tuple[int, int, _FrequentTokens]:
    """Return the total token count, the vocabulary size and the frequent tokens to broadcast.

    Tokens are bucketed by log2 count, and the highest buckets that fit the limit are selected.
    """
    log2_bucket = F.floor(F.log2("count"))
    histogram = counts.groupBy(log2_bucket).agg(F.sum("count"), F.count("*")).collect()
    total_tokens, vocab_size, min_bucket = 0, 0, 64
    for bucket, occurrences, num_distinct in sorted(histogram, reverse=True):
        total_tokens = total_tokens + occurrences
        vocab_size = vocab_size + num_distinct
        min_bucket = bucket if vocab_size <= broadcast_words else min_bucket
    return (
        total_tokens,
        vocab_size,
        _FrequentTokens(counts.where(log2_bucket >= min_bucket).toArrow()),
    )


class _FrequentTokens:
    """A lookup table of sorted token hashes, indexed by leading bits to avoid a binary search."""

    def __init__(self, counts: pa.Table) -> None:
        counts, prefix_bits = counts.sort_by("token"), len(counts).bit_length() + 1
        self._tokens = np.append(counts["token"].to_numpy(), np.iinfo(np.int64).max)
        self._logarithms = np.log10(np.append(counts["count"].to_numpy(), 0) + 1)
        self._shift = 64 - prefix_bits
        self._middle = 2 ** (prefix_bits - 1)
        prefixes = np.arange(-self._middle, self._middle) << self._shift
        self._directory = np.searchsorted(self._tokens, prefixes).astype(np.int32)

    def logarithms(self, tokens: np.ndarray) -> np.ndarray:
        """Return ``log10(count + 1)`` for each token, or 0 if it isn't in the table."""
        positions = self._directory.take((tokens >> self._shift) + self._middle).astype(
            np.intp
        )
        pending = np.flatnonzero(self._tokens.take(positions) < tokens)
        while len(pending):
            positions[pending] += 1
            pending = pending[self._tokens.take(positions[pending]) < tokens[pending]]
        return self._logarithms.take(positions) * (
            self._tokens.take(positions) == tokens
        )


def _lookup_tokens(texts: pa.Array, frequent: Broadcast) -> dict:
    """Return each text's totals over its frequent tokens, and a list of its remaining tokens."""
    tokens, offsets = _tokens(texts)
    log_counts = frequent.value.logarithms(tokens)
    rare_indices = np.flatnonzero(log_counts == 0)
    rare_offsets = np.searchsorted(rare_indices, offsets)
    return {
        "n_tokens": np.diff(offsets),
        "known": np.diff(offsets) - np.diff(rare_offsets),
        "logarithms": np.add.reduceat(log_counts, offsets[:-1]),
        "rare": pa.ListArray.from_arrays(rare_offsets, tokens[rare_indices]),
    }


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts, returning the flat token hashes and the per-text offsets."""
    data, byte_offsets = unpack_binary_array(pc.ascii_lower(texts), np.dtype(np.uint8))
    data = np.insert(data, byte_offsets, ord(" "))
    is_space = (data == ord(" ")) | ((data >= ord("\t")) & (data <= ord("\r")))
    starts, ends = np.flatnonzero(np.diff(is_space)).reshape(-1, 2).T + 1
    word_offsets = np.searchsorted(starts, byte_offsets + np.arange(len(byte_offsets)))
    tokens = np.insert(
        hash_byte_ranges(data, starts, ends), word_offsets[1:], _END_TOKEN
    )
    return tokens, word_offsets + np.arange(len(word_offsets))
