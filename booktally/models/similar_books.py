"""Find simulations that trade similar sets of symbols, using MinHash (Broder, 1997)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.scaling.execution import materialize
from booktally.scaling.joins import fan_out_join, lookup_join
from booktally.scaling.tiles import generate_ordered_pairs

_MIN_HASHES_PER_BAND = 4


def find_similar_books(
    positions: DataFrame, threshold: float = 0.5, miss_rate: float = 0.02
) -> DataFrame:
    """Find pairs whose symbol sets have an exact Jaccard ``similarity`` of at least ``threshold``.

    A pair exactly at the threshold is missed with a probability of at most ``miss_rate``. More
    similar pairs are missed far less often, and identical ones never. Books with the same symbols
    are deduplicated by fingerprint (the ``kind`` column) before the search.
    """
    symbols = materialize(
        positions.where(F.col("rsymbol").isNotNull())
        .select("simulation", "rsymbol")
        .distinct()
    )
    fingerprint = [F.bit_xor(F.xxhash64(F.lit(seed), "rsymbol")) for seed in (1, 2)]
    books = materialize(
        symbols.groupBy("simulation").agg(
            F.count("*").alias("size"),
            F.format_string("%016x%016x", *fingerprint).alias("kind"),
        )
    )
    representatives = books.groupBy("kind", "size").agg(
        F.min("simulation").alias("simulation")
    )
    symbol_sets = materialize(
        lookup_join(
            symbols, representatives, ["simulation"], spread_by=["rsymbol"]
        ).drop("simulation")
    )
    candidates = _find_candidate_pairs(symbol_sets, books.count(), threshold, miss_rate)
    verified_pairs = materialize(
        _verify_candidate_pairs(candidates, symbol_sets, threshold)
    )

    def select_books(side: str) -> DataFrame:
        return books.select(
            F.col("kind").alias(side), F.col("simulation").alias(f"{side}_book")
        )

    with_smaller_book = fan_out_join(
        select_books("smaller"), verified_pairs, ["smaller"], spread_by=["smaller_book"]
    )
    similar_pairs = fan_out_join(
        with_smaller_book,
        select_books("larger"),
        ["larger"],
        spread_by=["smaller_book"],
    )
    identical_pairs = generate_ordered_pairs(books, ["kind", "size"], "simulation")
    return similar_pairs.select(
        F.least("smaller_book", "larger_book").alias("simulation_a"),
        F.greatest("smaller_book", "larger_book").alias("simulation_b"),
        "shared_symbols",
        "similarity",
    ).unionByName(
        identical_pairs.select(
            "simulation_a",
            "simulation_b",
            F.col("size").alias("shared_symbols"),
            F.lit(1.0).alias("similarity"),
        )
    )


def _find_candidate_pairs(
    symbol_sets: DataFrame, num_books: int, threshold: float, miss_rate: float
) -> DataFrame:
    """Find pairs of symbol sets that collide in a MinHash band and pass the size-ratio filter.

    Unrelated books match on roughly one hash in ten, so each band gets an extra hash for every
    tenfold increase in books. This keeps a book's random collisions per band from growing with the
    number of books.
    """
    hashes_per_band = max(
        _MIN_HASHES_PER_BAND, math.ceil(math.log10(max(num_books, 1)))
    )
    num_bands = math.ceil(
        math.log(miss_rate) / math.log1p(-(threshold**hashes_per_band))
    )
    minhashes = [
        F.expr(f"min(xxhash64(symbol_hash, {seed}))")
        for seed in range(num_bands * hashes_per_band)
    ]
    band_hashes = F.slice(
        "minima", F.col("band") * hashes_per_band + 1, hashes_per_band
    )
    buckets = materialize(
        symbol_sets.withColumn("symbol_hash", F.xxhash64("rsymbol"))
        .groupBy(F.struct("size", "kind").alias("book"))
        .agg(F.array(*minhashes).alias("minima"))
        .withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(num_bands - 1))))
        .select("band", F.xxhash64(band_hashes).alias("bucket"), "book")
    )
    return materialize(
        generate_ordered_pairs(buckets, ["band", "bucket"], "book")
        .where(F.col("book_a.size") / F.col("book_b.size") >= threshold)
        .select(
            F.col("book_a.kind").alias("smaller"),
            F.col("book_b.kind").alias("larger"),
            (F.col("book_a.size") + F.col("book_b.size")).alias("sizes"),
        )
        .distinct()
    )


def _verify_candidate_pairs(
    candidates: DataFrame, symbol_sets: DataFrame, threshold: float
) -> DataFrame:
    """Filter candidates by exact Jaccard similarity, semi-joining the smaller set to the larger."""

    def select_symbols(side: str) -> DataFrame:
        return symbol_sets.select(F.col("kind").alias(side), "rsymbol")

    intersection_size = F.col("shared_symbols")
    return (
        fan_out_join(
            candidates, select_symbols("smaller"), ["smaller"], spread_by=["larger"]
        )
        .join(select_symbols("larger"), ["larger", "rsymbol"], "left_semi")
        .groupBy(candidates.columns)
        .agg(F.count("*").alias("shared_symbols"))
        .withColumn(
            "similarity", intersection_size / (F.col("sizes") - intersection_size)
        )
        .where(F.col("similarity") >= threshold)
    )
