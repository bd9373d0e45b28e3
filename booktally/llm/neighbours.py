"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, then every vector is assigned to a leaf. Adjacent leaves are
grouped into *cells* of bounded size, and an oversized leaf is split across several cells. A query
is routed only to the cells of the leaves it probes. The number of probes is calibrated by running
an exact search for a sample of the queries and increasing it until they reach the target recall.

Each task processes a *tile*: one cell and one block of the queries that probe it. A query is
shuffled once per cell and a vector once per block, so cells and blocks are made as large as memory
allows while still leaving a tile for every partition.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe
from booktally.llm.arrays import lengths_to_segment_ids
from booktally.llm.batches import share
from booktally.llm.kmeans_tree import KMeansTree
from booktally.llm.skew import bounded_sample
from booktally.scaling.execution import materialize, repartition_across_cores
from booktally.scaling.joins import lookup_join
from booktally.scaling.ranking import take_top_n_per_group

_RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
_CANDIDATE_SCHEMA = pa.schema(
    {"query_id": "int64", "vec_id": "int64", "score": "float64", "leaf": "int32"}
)
_QUERIES_AT_ONCE, _VECTORS_AT_ONCE = 256, 8192
_MIN_BLOCK_QUERIES = 32


@dataclass(frozen=True)
class IndexConfig:
    """Index structure, sample sizes and memory limits.

    The tree is fitted on ``sample_size`` vectors, with up to ``leaf_size`` of them per leaf.
    ``calibration_queries`` queries are searched exactly. A cell or query block holds at most about
    ``cell_size`` vectors, or fewer if their total component count would exceed ``cell_components``.
    """

    branching: int = 32
    leaf_size: int = 64
    sample_size: int = 32_768
    calibration_queries: int = 256
    cell_size: int = 65_536
    cell_components: int = 2**23

    def capacity(self, width: int) -> int:
        """Return the maximum number of vectors of dimension ``width`` per cell or query block."""
        return max(min(self.cell_size, self.cell_components // width), 1)


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    *,
    recall: float = 0.95,
    settings: IndexConfig = IndexConfig(),
) -> DataFrame:
    """Find the approximate top ``k`` vectors by inner product for each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Returns ``query_id``,
    ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double precision. Ties are
    broken by the smaller id. A query never matches its own id, and matches all other vectors if
    there are fewer than ``k``.

    Rows are dropped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id, keeping the lexicographically smallest
    vector. Shorter vectors are zero-padded. The result is empty if either input is empty.
    """
    vectors, queries = materialize(_filter_valid_vectors(vectors)), materialize(
        _filter_valid_vectors(queries)
    )
    widths = [
        df.agg(F.max(F.size("embedding"))).first()[0] for df in (vectors, queries)
    ]
    if None in widths:
        return create_local_dataframe(vectors.sparkSession, [], _RESULT_SCHEMA)
    # Ties go to the smaller id, so only the first k + 1 duplicates of a vector can be in a result.
    candidates = take_top_n_per_group(
        vectors, ["embedding"], ["vec_id"], k + 1, "copy"
    ).drop("copy")
    index = _VectorIndex.build(materialize(candidates), max(widths), settings)
    num_probes = index.calibrate(queries, k, recall)
    return index.search(queries, k, num_probes).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = F.forall(
        "embedding", lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return (
        vectors.where(F.col("vec_id").isNotNull())
        .where(is_finite & F.exists("embedding", lambda value: value != 0))
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


@dataclass(frozen=True)
class _VectorIndex:
    """A k-means tree, each leaf's size and cells, and ``rows`` with their ``leaf`` and ``cell``."""

    tree: KMeansTree
    width: int
    leaf_sizes: dict[int, int]
    leaf_cells: dict[int, range]
    rows: DataFrame
    settings: IndexConfig

    @classmethod
    def build(
        cls, vectors: DataFrame, width: int, settings: IndexConfig
    ) -> _VectorIndex:
        spark = vectors.sparkSession
        sample = bounded_sample(vectors, "vec_id", settings.sample_size).toArrow()
        tree = KMeansTree(
            _to_padded_matrix(sample["embedding"].combine_chunks(), width),
            settings.branching,
            settings.leaf_size,
        )
        broadcast_tree = share(spark, tree)

        @F.arrow_udf("int")
        def assign_leaf(embeddings: pa.Array) -> pa.Array:
            return pa.array(
                broadcast_tree.value.leaves_of(_to_padded_matrix(embeddings, width))
            )

        assigned_df = materialize(vectors.withColumn("leaf", assign_leaf("embedding")))
        leaf_sizes = dict(sorted(assigned_df.groupBy("leaf").count().collect()))
        # There are fewer queries than vectors, so use four times as many cells as query blocks.
        target_cell_size = math.ceil(
            sum(leaf_sizes.values()) / math.sqrt(4 * _partitions(spark))
        )
        leaf_cells = _assign_cells(
            leaf_sizes, min(target_cell_size, settings.capacity(width))
        )
        cell_lookup = create_local_dataframe(
            spark,
            [(leaf, cells.start, len(cells)) for leaf, cells in leaf_cells.items()],
            "leaf int, first_cell long, parts long",
        )
        cell = F.col("first_cell") + F.pmod(F.xxhash64("vec_id"), "parts")
        rows = assigned_df.join(F.broadcast(cell_lookup), "leaf").select(
            *assigned_df.columns, cell.alias("cell")
        )
        return cls(tree, width, leaf_sizes, leaf_cells, rows, settings)

    def calibrate(self, queries: DataFrame, k: int, recall: float) -> int:
        """Return the fewest leaf probes needed to reach ``recall`` on a sample of the queries.

        Uses a lower confidence bound: the mean recall minus two standard errors.
        """
        sample = materialize(
            bounded_sample(queries, "vec_id", self.settings.calibration_queries)
        )
        ground_truth = self.search(sample, k, self.tree.leaf_count)
        true_leaves = dict(
            ground_truth.groupBy("query_id").agg(F.collect_list("leaf")).collect()
        )
        sample_table = sample.toArrow().sort_by("vec_id")
        recall_curves = []
        for query_id, query in zip(
            sample_table["vec_id"].to_pylist(),
            _to_padded_matrix(sample_table["embedding"].combine_chunks(), self.width),
        ):
            if leaves := true_leaves.get(query_id):
                hits_per_leaf = np.bincount(leaves, minlength=self.tree.leaf_count)
                probe_order = list(self.tree.best_bins_first(query))
                recall_curves.append(
                    np.cumsum(hits_per_leaf[probe_order]) / len(leaves)
                )
        if not recall_curves:
            return self.tree.leaf_count
        lower_bound = np.mean(recall_curves, axis=0) - 2 * np.std(
            recall_curves, axis=0
        ) / np.sqrt(len(recall_curves))
        return (
            min(
                np.flatnonzero(lower_bound >= recall).tolist(),
                default=self.tree.leaf_count,
            )
            + 1
        )

    def search(self, queries: DataFrame, k: int, num_probes: int) -> DataFrame:
        """Return each query's top ``k`` from ``num_probes`` leaves, with ``rank`` and ``leaf``."""
        spark, width = queries.sparkSession, self.width
        routing = share(spark, (self.tree, self.leaf_sizes, self.leaf_cells))
        vector_type = queries.schema["embedding"].dataType.simpleString()
        probes = materialize(
            repartition_across_cores(queries, "vec_id").mapInArrow(
                lambda batches: _generate_probes(
                    batches, routing, width, k, num_probes
                ),
                f"cell long, query_id long, query {vector_type}, leaves array<int>",
            )
        )
        # Replicate hot cells and salt their queries, so that each replica serves one query block.
        target_block_size = max(
            probes.count() // _partitions(spark), _MIN_BLOCK_QUERIES
        )
        num_blocks = F.ceil(
            F.count("*") / min(target_block_size, self.settings.capacity(width))
        )
        replica_counts = materialize(
            probes.groupBy("cell").agg(num_blocks.alias("copies"))
        )
        query_side = lookup_join(
            probes, replica_counts, ["cell"], spread_by=["query_id"]
        ).withColumn("copy", F.pmod(F.xxhash64("query_id"), "copies"))
        index_side = lookup_join(
            self.rows, replica_counts, ["cell"], spread_by=["vec_id"]
        ).select(
            *self.rows.columns,
            F.explode(F.sequence(F.lit(0), F.col("copies") - 1)).alias("copy"),
        )
        query_side, index_side = (
            repartition_across_cores(side, "cell", "copy").groupBy("cell", "copy")
            for side in (query_side, index_side)
        )
        candidates = query_side.cogroup(index_side).applyInArrow(
            lambda probes, rows: _scan_cell(probes, rows, width, k),
            "query_id long, vec_id long, score double, leaf int",
        )
        return take_top_n_per_group(
            candidates, ["query_id"], [F.desc("score"), "vec_id"], k, "rank"
        )


def _partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _assign_cells(leaf_sizes: dict[int, int], cell_size: int) -> dict[int, range]:
    """Map each leaf to one cell shared with adjacent leaves, or to several dedicated cells."""
    cells, next_cell, remaining_capacity = {}, 0, 0
    for leaf, size in leaf_sizes.items():
        if size > remaining_capacity:
            cells[leaf] = range(next_cell, next_cell - (-size // cell_size))
            next_cell = cells[leaf].stop
            remaining_capacity = cell_size
        else:
            cells[leaf] = range(next_cell - 1, next_cell)
        remaining_capacity -= size
    return cells


def _generate_probes(
    batches: Iterator[pa.RecordBatch],
    routing: Broadcast,
    width: int,
    k: int,
    num_probes: int,
) -> Iterator[pa.RecordBatch]:
    """Yield one row per query and cell, listing the leaves to probe in that cell.

    More than ``num_probes`` leaves are probed if they would otherwise hold too few candidates.
    """
    tree, leaf_sizes, leaf_cells = routing.value

    def route_query(query: np.ndarray) -> dict[int, list[int]]:
        leaves_by_cell = defaultdict(list)
        num_candidates = 0
        for num_probed, leaf in enumerate(tree.best_bins_first(query), 1):
            for cell in leaf_cells.get(leaf, ()):
                leaves_by_cell[cell].append(leaf)
            num_candidates += leaf_sizes.get(leaf, 0)
            if num_probed >= num_probes and num_candidates > k:
                break
        return leaves_by_cell

    for batch in batches:
        for start in range(0, len(batch), _QUERIES_AT_ONCE):
            queries = batch.slice(start, _QUERIES_AT_ONCE)
            routes = list(
                map(route_query, _to_padded_matrix(queries["embedding"], width))
            )
            exploded_queries = queries.take(
                lengths_to_segment_ids(list(map(len, routes)))
            )
            leaves = [cell_leaves for route in routes for cell_leaves in route.values()]
            yield pa.record_batch(
                {
                    "cell": [cell for route in routes for cell in route],
                    "query_id": exploded_queries["vec_id"],
                    "query": exploded_queries["embedding"],
                    "leaves": pa.array(leaves, pa.list_(pa.int32())),
                }
            )


def _scan_cell(probes: pa.Table, rows: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top ``k`` vectors from the leaves it probes in one cell."""
    top_k = _CANDIDATE_SCHEMA.empty_table()
    rows = rows.sort_by("leaf")
    for start in range(0, len(rows) if len(probes) else 0, _VECTORS_AT_ONCE):
        candidates = _scan_leaves(probes, rows.slice(start, _VECTORS_AT_ONCE), width, k)
        merged = pa.concat_tables([top_k, candidates]).sort_by(
            [
                ("query_id", "ascending"),
                ("score", "descending"),
                ("vec_id", "ascending"),
            ]
        )
        query_ids = merged["query_id"].to_numpy()
        top_k = merged.filter(
            np.arange(len(query_ids)) - np.searchsorted(query_ids, query_ids) < k
        )
    return top_k


def _scan_leaves(probes: pa.Table, rows: pa.Table, width: int, k: int) -> pa.Table:
    """Return each query's top ``k`` from a leaf-sorted chunk that fits in one score matrix."""
    vec_ids = rows["vec_id"].to_numpy()
    leaves = rows["leaf"].to_numpy()
    vectors = _to_padded_matrix(rows["embedding"].combine_chunks(), width)
    tolerance = 4 * width * np.finfo(float).eps * np.linalg.norm(vectors, axis=1).max()
    result_batches = []
    for batch in probes.to_batches(_QUERIES_AT_ONCE):
        query_ids, queries = batch["query_id"].to_numpy(), _to_padded_matrix(
            batch["query"], width
        )
        probe_query_idx = lengths_to_segment_ids(
            batch["leaves"].value_lengths().to_numpy()
        )
        probed_leaves = batch["leaves"].flatten().to_numpy()
        scores = np.full((len(queries), len(vec_ids)), -np.inf)
        for leaf in np.unique(probed_leaves):
            vector_idx = slice(*np.searchsorted(leaves, [leaf, leaf + 1]))
            query_idx = probe_query_idx[probed_leaves == leaf]
            scores[query_idx, vector_idx] = queries[query_idx] @ vectors[vector_idx].T
        scores[query_ids[:, None] == vec_ids] = -np.inf

        # Rounding in a matrix product depends on position, so rescore the candidates near or above
        # the cutoff with a fixed summation order.
        kth = max(len(vec_ids) - k, 0)
        cutoff = np.partition(scores, kth)[:, kth] - tolerance * np.linalg.norm(
            queries, axis=1
        )
        query_idx, vector_idx = np.nonzero(
            (scores >= cutoff[:, None]) & (scores > -np.inf)
        )
        exact_scores = sum(
            queries[query_idx, axis] * vectors[vector_idx, axis]
            for axis in range(width)
        )
        order = np.lexsort((vec_ids[vector_idx], -exact_scores, query_idx))
        top_k_idx = order[
            np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k
        ]
        columns = [
            query_ids[query_idx],
            vec_ids[vector_idx],
            exact_scores,
            leaves[vector_idx],
        ]
        result_batches.append(
            pa.record_batch(
                [column[top_k_idx] for column in columns], schema=_CANDIDATE_SCHEMA
            )
        )
    return pa.Table.from_batches(result_batches, _CANDIDATE_SCHEMA)


def _to_padded_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix with one row per vector."""
    matrix = np.zeros((len(embeddings), width))
    mask = np.arange(width) < embeddings.value_lengths().to_numpy()[:, None]
    matrix[mask] = embeddings.flatten().to_numpy()
    return matrix
