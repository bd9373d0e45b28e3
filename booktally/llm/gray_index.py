"""Exact Hamming-distance self-join of 64-bit codes using a hierarchical Gray-order index.

The index follows Tang et al., "Efficient Processing of Hamming-Distance-Based Similarity-Search
Queries over MapReduce" (2015). Neighbours in Gray order share most leading bits, so the sorted
codes are grouped level by level, and each node stores masks of the bits that are 1, and those that
are 0, in every code in its subtree. The bits on which two nodes disagree give a lower bound on the
distance between their codes; the node pair is pruned once that bound exceeds the radius.

Two codes within the radius differ by at most half the radius in one of their 32-bit halves. Two
trees are therefore built, each with a different half as the prefix, and a pair is also pruned when
its prefix distance exceeds half the radius. The number of comparisons per node then grows only
with the depth.

The levels above the *pages* of codes are DataFrames and are traversed with joins. Tasks traverse
the levels within each pair of pages and emit a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.scaling.execution import materialize, repartition_across_cores
from booktally.scaling.ranking import with_distributed_row_number

PAGE_SIZE = 8192
_UPPER_FAN_OUT = 8
_INNER_FAN_OUT = 4
_PAIR_BATCH_SIZE = 2**14


def find_spanning_edges(
    codes: DataFrame, radius: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return edges (``node``, smaller ``parent``) spanning the components of the similarity graph.

    ``codes`` must have a ``code`` column without duplicates. Two codes are adjacent in the graph if
    their Hamming distance is at most ``radius``.
    """
    pages = materialize(_build_pages(codes, page_size))
    pairs = _find_candidate_page_pairs(pages.drop("codes"), radius)
    for side in ("left", "right"):
        page_codes = pages.select(
            "tree", F.col("node").alias(side), F.col("codes").alias(f"{side}s")
        )
        pairs = repartition_across_cores(pairs, "tree", side).join(
            page_codes, ["tree", side]
        )
    edges = pairs.mapInArrow(
        partial(_link_pages, radius=radius), "tree int, code long, other_code long"
    )
    endpoints = [_swap_halves_for_tree(F.col(name)) for name in ("code", "other_code")]
    return edges.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
    )


def with_gray_rank(codes: DataFrame) -> DataFrame:
    """Add ``gray_rank``, a sort key that orders ``code`` by the reflected Gray code sequence."""
    ranked = codes.withColumn("gray_rank", F.col("code"))
    rank = F.col("gray_rank")
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", rank.bitwiseXOR(F.shiftrightunsigned(rank, shift))
        )
    return ranked.withColumn("gray_rank", rank.bitwiseXOR(F.lit(-(2**63))))


def _swap_halves_for_tree(code: Column) -> Column:
    """Swap the code's 32-bit halves where ``tree`` is 1. Applying it twice restores the code."""
    swapped = F.shiftleft(code, 32).bitwiseOR(F.shiftrightunsigned(code, 32))
    return F.when(F.col("tree") == 0, code).otherwise(swapped)


def _build_pages(codes: DataFrame, page_size: int) -> DataFrame:
    """Split each tree's Gray-ordered codes by row count, so dense clusters span several pages."""
    entries = codes.select("code", F.explode(F.lit([0, 1])).alias("tree"))
    entries = with_gray_rank(
        entries.withColumn("code", _swap_halves_for_tree(F.col("code")))
    )
    return (
        with_distributed_row_number(entries, ["tree"], ["gray_rank"], "place")
        .groupBy("tree", F.expr(f"(place - 1) div {page_size}").alias("node"))
        .agg(
            F.bit_and("code").alias("ones"),
            F.bit_and(F.bitwise_not("code")).alias("zeros"),
            F.sort_array(F.collect_list(F.struct("place", "code")))["code"].alias(
                "codes"
            ),
        )
    )


def _find_candidate_page_pairs(pages: DataFrame, radius: int) -> DataFrame:
    """Traverse the trees top-down and return the unpruned page pairs (``left`` <= ``right``)."""
    last_page = pages.agg(F.max("node")).first()[0] or 0
    spans = [1]
    while spans[-1] * _UPPER_FAN_OUT <= last_page:
        spans.append(spans[-1] * _UPPER_FAN_OUT)

    pairs = pages.sparkSession.range(2).selectExpr(
        "int(id) AS tree", "0L AS left", "0L AS right"
    )
    left = F.col("left_child")
    right = F.col("right_child")
    diff_bits = (
        left["ones"]
        .bitwiseAND(right["zeros"])
        .bitwiseOR(left["zeros"].bitwiseAND(right["ones"]))
    )
    for span in reversed(spans):
        children = (
            pages.groupBy("tree", F.expr(f"node div {span}").alias("node"))
            .agg(F.bit_and("ones").alias("ones"), F.bit_and("zeros").alias("zeros"))
            .select(
                "tree",
                F.expr(f"node div {_UPPER_FAN_OUT}"),
                F.struct("node", "ones", "zeros"),
            )
        )
        for side in ("left", "right"):
            pairs = pairs.join(
                children.toDF("tree", side, f"{side}_child"), ["tree", side]
            )
        pairs = pairs.where(
            (left["node"] <= right["node"])
            & (F.bit_count(diff_bits) <= radius)
            & (F.bit_count(F.shiftrightunsigned(diff_bits, 32)) <= radius // 2)
        ).select("tree", left["node"].alias("left"), right["node"].alias("right"))
    return pairs


def _link_pages(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for tree, left_page, right_page in zip(
            batch["tree"], batch["lefts"], batch["rights"]
        ):
            left = left_page.values.to_numpy()
            right = right_page.values.to_numpy()
            codes, code_ids = np.unique(
                np.concatenate([left, right]), return_inverse=True
            )
            roots = np.arange(len(codes))
            for left_idx, right_idx in _find_close_pairs(left, right, radius):
                roots = _union_components(
                    roots, code_ids[left_idx], code_ids[len(left) + right_idx]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(codes)))
            yield pa.record_batch(
                {
                    "tree": pa.repeat(tree, len(non_roots)),
                    "code": codes[non_roots],
                    "other_code": codes[roots[non_roots]],
                }
            )


def _find_close_pairs(
    left: np.ndarray, right: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all matching code pairs between two pages, in bounded batches."""
    height = 1
    while _INNER_FAN_OUT**height < max(len(left), len(right)):
        height += 1
    left_levels = _build_tree_levels(left, height)
    right_levels = _build_tree_levels(right, height)
    stack = [(height - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
    while stack:
        level, left_nodes, right_nodes = stack.pop()
        left_ones, left_zeros = left_levels[level][:, left_nodes, :, None]
        right_ones, right_zeros = right_levels[level][:, right_nodes, None, :]
        diff_bits = (left_ones & right_zeros) | (left_zeros & right_ones)
        pair_idx, left_child, right_child = np.nonzero(
            (np.bitwise_count(diff_bits) <= radius)
            & (np.bitwise_count(diff_bits >> 32) <= radius // 2)
        )
        left_nodes = left_nodes[pair_idx] * _INNER_FAN_OUT + left_child
        right_nodes = right_nodes[pair_idx] * _INNER_FAN_OUT + right_child
        span = _INNER_FAN_OUT**level
        in_bounds = (left_nodes * span < len(left)) & (right_nodes * span < len(right))
        left_nodes = left_nodes[in_bounds]
        right_nodes = right_nodes[in_bounds]
        if level == 0:
            yield left_nodes, right_nodes
            continue
        for start in range(0, len(left_nodes), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            stack.append((level - 1, left_nodes[batch], right_nodes[batch]))


def _build_tree_levels(codes: np.ndarray, height: int) -> list[np.ndarray]:
    """Build each level's ones and zeros bitmasks bottom-up, indexed by parent and child."""
    nodes = np.stack([codes, ~codes]).view(np.uint64)
    levels = []
    for _ in range(height):
        padded = np.pad(
            nodes, [(0, 0), (0, -nodes.shape[1] % _INNER_FAN_OUT)], mode="edge"
        )
        levels.append(padded.reshape(2, -1, _INNER_FAN_OUT))
        nodes = np.bitwise_and.reduce(levels[-1], axis=2)
    return levels


def _union_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Union ``src`` with ``dst`` pairwise and return the smallest index in each node's component."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
