"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) of word shingles."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_digest

from booktally.llm.batches import unique_column_name, with_text_udf_columns
from booktally.llm.gray_index import PAGE_SIZE, find_spanning_edges
from booktally.llm.skew import salted_join, with_group_aggregates
from booktally.scaling.components import find_connected_components
from booktally.scaling.execution import materialize
from booktally.scaling.ranking import take_top_n_per_group

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    *,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Transitively group documents with fingerprints within Hamming distance ``max_distance``.

    Returns ``doc_id``, ``text_hash``, ``fingerprint`` (a signed long) and ``component_id`` (the
    smallest id in the group) for every row. Texts without words have fingerprint 0 and are matched
    like any other. Duplicate rows are preserved. Rows with null ids are grouped too, but
    ``component_id`` is null only if every id in the group is null. Other columns are ignored, texts
    are never truncated, tied bits resolve to 0, and empty input gives empty output.
    """
    members = _assign_groups(documents, shingle_words, max_distance, page_size)
    return with_group_aggregates(
        members,
        ["group"],
        {"component_id": (F.min, "doc_id")},
        spread_by=["doc_id", "text_hash"],
    ).drop("group")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep one row, with all its columns, per group from ``find_near_duplicate_groups``.

    The row with the smallest id (nulls last) is kept, with ties broken by the smallest text hash.
    If several rows match on both, only one is kept.
    """
    key_col = unique_column_name(documents)
    id_fields = [F.col("doc_id").isNull().alias("unnamed"), "doc_id"]
    members = _assign_groups(documents, shingle_words, max_distance, PAGE_SIZE)
    key_counts = members.groupBy(
        "group", F.struct(*id_fields, "text_hash").alias(key_col)
    ).count()
    duplicate_keys = materialize(
        with_group_aggregates(
            key_counts,
            ["group"],
            {"keeper": (F.min, key_col), "rows": (F.sum, "count")},
            spread_by=[key_col],
            having=F.col("rows") > 1,
        )
        .withColumn("stays", F.col(key_col) == F.col("keeper"))
        .where(~F.col("stays") | (F.col("count") > 1))
        .select(key_col, "stays")
    )
    # No text is shuffled as long as the duplicate keys are small enough for Spark to broadcast.
    keyed = documents.withColumn(
        key_col, F.struct(*id_fields, F.xxhash64("text").alias("text_hash"))
    )
    deduped = keyed.join(duplicate_keys, key_col, "left_anti")
    if not duplicate_keys.where("stays").isEmpty():
        tied_rows = keyed.join(duplicate_keys.where("stays"), key_col, "left_semi")
        rank_col = unique_column_name(tied_rows)
        deduped = deduped.union(
            take_top_n_per_group(tied_rows, [key_col], [key_col], 1, rank_col).drop(
                rank_col
            )
        )
    return deduped.drop(key_col)


def with_fingerprint(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``fingerprint`` column, the bitwise majority of the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Every occurrence of a shingle counts.
    A text with fewer than ``shingle_words`` words is one shingle, and one without words gives 0.
    """
    return with_text_udf_columns(
        documents, partial(_fingerprints, width=shingle_words), "fingerprint long"
    )


def _assign_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, page_size: int
) -> DataFrame:
    """Return each row's fingerprint and ``group``, searching only the distinct fingerprints."""
    fingerprints = materialize(
        with_fingerprint(
            documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash")),
            shingle_words,
        ).drop("text")
    )
    codes = fingerprints.select(F.col("fingerprint").alias("code")).distinct()
    components = find_connected_components(
        find_spanning_edges(codes, max_distance, page_size)
    )
    joined = salted_join(
        fingerprints,
        components.withColumnRenamed("node", "fingerprint"),
        ["fingerprint"],
        "left",
        spread_by=["doc_id", "text_hash"],
    )
    return joined.select(
        *fingerprints.columns, F.coalesce("parent", "fingerprint").alias("group")
    )


def _fingerprints(texts: pa.Array, width: int) -> dict:
    digests = b"".join(
        _compute_simhash(text, width) for text in texts.cast(pa.binary()).to_pylist()
    )
    return {"fingerprint": np.frombuffer(digests, ">i8").astype(np.int64)}


def _compute_simhash(text: bytes, width: int) -> bytes:
    words = text.lower().split()
    width = min(width, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_digest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    while batch := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(batch, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(words) - width + 1).tobytes()
