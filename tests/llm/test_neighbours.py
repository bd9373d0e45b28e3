"""Tests for nearest neighbour search, checked against brute-force search."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from booktally.frames import create_local_dataframe
from booktally.llm.kmeans_tree import KMeansTree
from booktally.llm.neighbours import IndexConfig, find_nearest_neighbours
from tests.comparing import rows
from tests.llm.corpora import with_conflicting_columns


def table(spark, vectors):
    return create_local_dataframe(
        spark, vectors, "vec_id long, embedding array<double>"
    )


def clustered(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))[rng.integers(30, size=count)]
    return (centres + 0.4 * rng.normal(size=(count, 16))) * rng.uniform(
        0.5, 2, (count, 1)
    )


def test_best_bin_first_visits_each_leaf_once_and_nearest_leaves_early():
    vectors = clustered(4000)
    tree = KMeansTree(vectors, 4, 30)
    leaves, hits = tree.leaves_of(vectors), []
    for query in vectors[:50]:
        order = list(tree.best_bins_first(query))
        assert sorted(order) == list(range(tree.leaf_count))
        hits += list(
            np.isin(
                leaves[np.argsort(-vectors @ query)[:20]], order[: len(order) // 10]
            )
        )
    assert np.mean(hits) > 0.9


@pytest.mark.parametrize("shape", ["clustered", "uniform"])
def test_meets_recall_target_with_exact_scores_despite_near_duplicates(spark, shape):
    rng = np.random.default_rng(1)
    vectors = clustered(3000) if shape == "clustered" else rng.normal(size=(3000, 16))
    vectors[:500] = vectors[0]
    vectors[500:1000] = vectors[0] + 1e-6 * rng.normal(size=(500, 16))
    vectors_df = table(spark, enumerate(vectors.tolist()))
    config = IndexConfig(6, 20, sample_size=1000, calibration_queries=60, cell_size=100)
    neighbours = defaultdict(list)
    result_df = find_nearest_neighbours(
        vectors_df, vectors_df.where("vec_id % 20 = 0"), settings=config
    )
    for query_id, rank, vec_id, score in sorted(rows(result_df)):
        assert rank == len(neighbours[query_id]) + 1 and vec_id != query_id
        assert score == np.cumsum(vectors[query_id] * vectors[vec_id])[-1]
        neighbours[query_id].append((-score, vec_id))

    recalls = []
    for query_id in range(0, 3000, 20):
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        exact = sorted((-score, n) for n, score in enumerate(scores) if n != query_id)[
            :20
        ]
        assert len(neighbours[query_id]) == 20 and neighbours[query_id] == sorted(
            neighbours[query_id]
        )
        recalls.append(len(set(exact) & set(neighbours[query_id])) / 20)
    assert np.mean(recalls) >= 0.9


def test_results_are_independent_of_shuffle_partition_count(spark, configure):
    vectors = np.random.default_rng(2).normal(size=(20_000, 4)).round(1)
    vectors_df = create_local_dataframe(
        spark, enumerate(vectors.tolist()), "vec_id long, embedding array<float>"
    )

    def run_search(num_partitions: int) -> list[tuple]:
        configure({"spark.sql.shuffle.partitions": num_partitions})
        return sorted(
            rows(
                find_nearest_neighbours(
                    vectors_df, vectors_df.where("vec_id % 200 = 0")
                )
            )
        )

    baseline = run_search(num_partitions=1)
    assert len(baseline) == 100 * 20 and run_search(num_partitions=16) == baseline


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [float("-inf"), 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0]),
        (2, [2.0]),
        (4, [-1.0, 0.0, 7.0]),
    ]
    input_df = table(
        spark,
        [
            *valid_rows,
            *enumerate(invalid_vectors, 10),
            (None, [9.0, 9.0]),
            (4, [8.0, 8.0]),
        ],
    )
    input_df = with_conflicting_columns(input_df)
    result_df = find_nearest_neighbours(
        input_df, input_df.where("vec_id = 0 OR vec_id >= 10")
    )
    assert sorted(rows(result_df)) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 4, -1.0)]


@pytest.mark.parametrize("vectors", [[], [(0, [1.0])]])
def test_returns_no_rows_for_fewer_than_two_vectors(spark, vectors):
    assert (
        find_nearest_neighbours(table(spark, vectors), table(spark, vectors)).collect()
        == []
    )
