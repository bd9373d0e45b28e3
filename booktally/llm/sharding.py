"""Partition a corpus into shards of near-equal byte size while co-locating related documents.

Implements balanced label propagation (Ugander and Backstrom, 2013). Identical texts are contracted
into one node, and linked nodes start out evenly distributed. Each iteration joins nodes to their
neighbours' shards and proposes moving them to the shard with the highest link weight. Move requests
are aggregated into a table of bounded size and approved subject to shard capacity. Isolated nodes
are assigned last to balance the shard sizes.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, count
from math import inf

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe
from booktally.llm.skew import (
    salted_join,
    with_group_aggregates,
    with_exclusive_prefix_sum,
)
from booktally.scaling.execution import materialize, materialize_all
from booktally.scaling.ranking import with_distributed_row_number

_HEAVY_NODES_PER_SHARD = 64
_MAX_REQUEST_ROWS = 2**14
_MOVE_REQUEST_KEYS = ["shard", "target", "gain_level", "lot"]


def shard_documents(
    documents: DataFrame,
    num_shards: int = 16,
    *,
    links: DataFrame | None = None,
    carry: Sequence[str] = (),
    slack: float = 0.005,
    min_gain: float = 0.001,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive, zero-based ``slot`` within that shard.

    Returns ``doc_id``, ``size`` (the text's UTF-8 bytes plus 1), ``shard``, ``slot`` and the
    passthrough columns in ``carry``. ``links`` has ``doc_id``, ``other_id`` and ``weight``, and
    defaults to the output of ``build_shared_line_links``. Links with a null, an unknown id or a
    non-positive weight are ignored.

    Identical texts get adjacent slots in one shard. If they exceed a shard's size, they are split
    across as few shards as possible. No move pushes a shard above the mean size by more than the
    fraction ``slack``. Iteration stops once two consecutive passes reduce the edge cut by no more
    than the fraction ``min_gain``. Ties go to the lower shard id. Null text is treated as empty,
    duplicate rows and rows with null ids are all assigned, and empty input gives empty output.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    df, links = materialize_all(
        documents.select(
            F.col("doc_id").cast("long"),
            (F.octet_length(text).cast("long") + 1).alias("size"),
            F.xxhash64(text).alias("node"),
            *(
                F.struct("*")[name].alias(f"carried_{index}")
                for index, name in enumerate(carry)
            ),
        ),
        (
            build_shared_line_links(documents)
            if links is None
            else links["doc_id", "other_id", "weight"]
        ),
    )
    mean_load = (df.agg(F.sum("size")).first()[0] or 0) / num_shards
    df = _split_oversized_groups(df, mean_load)
    assignments = _assign_nodes_to_shards(
        df, materialize(_build_edges(df, links)), num_shards, mean_load, slack, min_gain
    )
    sharded = salted_join(df, assignments, ["node"], spread_by=["doc_id"])
    output_cols = {
        "doc_id": F.col("doc_id"),
        "size": F.col("size"),
        "shard": F.col("shard"),
        "slot": F.col("place") - 1,
    }
    passthrough_cols = {
        name: F.col(f"carried_{index}")
        for index, name in enumerate(carry)
        if name.lower() not in output_cols
    }
    return with_distributed_row_number(
        sharded, ["shard"], ["node", "doc_id"], "place"
    ).select(
        *(
            column.alias(name)
            for name, column in (output_cols | passthrough_cols).items()
        )
    )


def write_shards(documents: DataFrame, path: str, num_shards: int = 16) -> None:
    """Write the documents to a new Parquet table, partitioned by shard and sorted by slot."""
    sharded = shard_documents(documents, num_shards, carry=documents.columns)
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def build_shared_line_links(documents: DataFrame, min_bytes: int = 120) -> DataFrame:
    """Link each document to the lowest-id document containing each of its long lines.

    A long line has at least ``min_bytes`` bytes, and ``weight`` is the number of such lines behind
    a link. This co-locates near duplicates and quotations, which helps deduplication and
    compression. A common line produces a star graph rather than all pairs.
    """
    long_lines = F.filter(
        F.split("text", "\n"), lambda line: F.octet_length(line) >= min_bytes
    )
    hashes = F.array_distinct(F.transform(long_lines, lambda line: F.xxhash64(line)))
    lines = materialize(documents.select("doc_id", F.explode(hashes).alias("line")))
    return (
        with_group_aggregates(
            lines,
            ["line"],
            {"other_id": (F.min, "doc_id"), "last_id": (F.max, "doc_id")},
            spread_by=["doc_id"],
            having=F.col("other_id") < F.col("last_id"),
        )
        .where(F.col("doc_id") != F.col("other_id"))
        .groupBy("doc_id", "other_id")
        .agg(F.count("*").alias("weight"))
    )


def _split_oversized_groups(df: DataFrame, mean_load: float) -> DataFrame:
    """Split each group of identical texts that exceeds the mean shard size into nodes that fit."""
    groups = df.groupBy("node").agg(F.sum("size").alias("bytes"))
    # Safe to collect: there are fewer oversized groups than shards.
    oversized = [
        group.node for group in groups.where(F.col("bytes") > mean_load).collect()
    ]
    if not oversized:
        return df
    is_oversized = F.col("node").isin(oversized)
    split_id = F.floor(
        (F.col("copy") - 1) / F.greatest(F.floor(mean_load / F.col("size")), F.lit(1))
    )
    numbered = with_distributed_row_number(
        df.where(is_oversized), ["node"], ["doc_id"], "copy"
    )
    splits = numbered.withColumn("node", F.xxhash64("node", split_id)).drop("copy")
    return materialize(df.where(~is_oversized).unionByName(splits))


def _build_edges(df: DataFrame, links: DataFrame) -> DataFrame:
    """Convert document links to symmetric node edges, dropping self-loops and summing weights."""
    doc_nodes = df.groupBy("doc_id").agg(F.min("node"))
    links = links.where((F.col("weight") > 0) & (F.col("weight") < float("inf")))
    links = salted_join(
        links, doc_nodes.toDF("doc_id", "one"), ["doc_id"], spread_by=["other_id"]
    )
    links = salted_join(
        links, doc_nodes.toDF("other_id", "other"), ["other_id"], spread_by=["doc_id"]
    )
    return (
        links.where(F.col("one") != F.col("other"))
        .selectExpr("stack(2, one, other, other, one) AS (node, neighbour)", "weight")
        .groupBy("node", "neighbour")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )


def _assign_nodes_to_shards(
    df: DataFrame,
    edges: DataFrame,
    num_shards: int,
    mean_load: float,
    slack: float,
    min_gain: float,
) -> DataFrame:
    """Return the ``shard`` assigned to each ``node``."""
    priorities = edges.groupBy("node").agg(
        (F.count("*") + F.pmod("node", F.lit(2**20)) / 2**20).alias("standing")
    )
    nodes = materialize(
        df.groupBy("node")
        .agg(F.sum("size").alias("bytes"))
        .join(priorities, "node", "left")
    )
    is_heavy = F.col("bytes") > mean_load / _HEAVY_NODES_PER_SHARD
    is_linked = F.col("standing").isNotNull()
    light = nodes.where(~is_heavy)
    byte_totals = dict(light.groupBy(is_linked).agg(F.sum("bytes")).collect())
    linked_bytes = byte_totals.get(True, 0)
    isolated_bytes = byte_totals.get(False, 0)

    heavy, loads = _assign_heavy_nodes(nodes.where(is_heavy), num_shards)
    assigned = materialize(
        heavy.union(_fill_shards(light.where(is_linked), linked_bytes, loads))
    )
    bytes_by_shard = dict(assigned.groupBy("shard").agg(F.sum("bytes")).collect())
    loads = [bytes_by_shard.get(shard, 0) for shard in range(num_shards)]
    # Allow extra imbalance, since the isolated nodes assigned afterwards will offset it.
    margin = slack * mean_load + isolated_bytes / num_shards / 2
    linked, loads = _run_label_propagation(
        assigned.where(is_linked), edges, loads, margin, min_gain
    )
    isolated = _fill_shards(light.where(~is_linked), isolated_bytes, loads)
    return (
        assigned.where(~is_linked)
        .unionByName(linked)
        .unionByName(isolated)
        .select("node", "shard")
    )


def _assign_heavy_nodes(
    nodes: DataFrame, num_shards: int
) -> tuple[DataFrame, list[int]]:
    """Greedily assign each node, largest first, to the least-loaded shard.

    The size threshold bounds the number of heavy nodes, so they are safe to collect.
    """
    loads, assignments = [0] * num_shards, []
    for node in sorted(nodes.collect(), key=lambda node: (-node.bytes, node.node)):
        shard = loads.index(min(loads))
        loads[shard] += node.bytes
        assignments.append((*node, shard))
    return (
        create_local_dataframe(
            nodes.sparkSession, assignments, f"{nodes.schema.toDDL()}, shard int"
        ),
        loads,
    )


def _fill_shards(nodes: DataFrame, total_bytes: int, loads: list[int]) -> DataFrame:
    """Assign nodes totalling ``total_bytes`` in hash order, balancing loads by water-filling."""
    cumulative_loads = enumerate(accumulate(sorted(loads)), 1)
    target_load = min((total_bytes + load_sum) / n for n, load_sum in cumulative_loads)
    end_offsets = list(accumulate(max(target_load - load, 0.0) for load in loads))
    midpoint = F.col("before") + F.col("bytes") / 2
    shard = F.size(
        F.filter(
            F.lit(end_offsets[:-1]).cast("array<double>"), lambda end: end <= midpoint
        )
    )
    with_offsets = with_exclusive_prefix_sum(nodes, ["node"], "bytes", "before")
    return with_offsets.select(*nodes.columns, shard.alias("shard"))


def _run_label_propagation(
    nodes: DataFrame, edges: DataFrame, loads: list[int], margin: float, min_gain: float
) -> tuple[DataFrame, list[int]]:
    """Move nodes until the edge cut stops improving, keeping loads within ``margin`` of the mean.

    Returns the assignment with the lowest cut and its shard loads.
    """
    mean_load = sum(loads) / len(loads)
    num_buckets = max(_MAX_REQUEST_ROWS // len(loads) ** 2, 1)
    best_cuts = [inf, inf]
    for iteration in count():
        proposals = materialize(propose_moves(nodes, edges, num_buckets, iteration))
        sums = (F.sum(name).alias(name) for name in ("bytes", "gain", "cut"))
        groups = proposals.groupBy(_MOVE_REQUEST_KEYS).agg(*sums).collect()
        cut = sum(group.cut for group in groups)
        if cut < best_cuts[-1]:
            best = proposals.select(nodes.columns), loads
        best_cuts.append(min(cut, best_cuts[-1]))
        if not cut or best_cuts[-1] >= (1 - min_gain) * best_cuts[-3]:
            return best
        requests = [group for group in groups if group.target is not None]
        approved, loads = approve_moves(
            requests, loads, mean_load - margin, mean_load + margin
        )
        approved_df = create_local_dataframe(
            nodes.sparkSession,
            [
                (*request[: len(_MOVE_REQUEST_KEYS)], request.target)
                for request in approved
            ],
            "shard int, target int, gain_level int, lot int, new_shard int",
        )
        nodes = proposals.join(
            F.broadcast(approved_df), _MOVE_REQUEST_KEYS, "left"
        ).select(
            "node", "bytes", F.coalesce("new_shard", "shard").alias("shard"), "standing"
        )


def propose_moves(
    nodes: DataFrame, edges: DataFrame, num_buckets: int, iteration: int
) -> DataFrame:
    """Return each node's ``cut`` edge weight and a ``target`` shard that would reduce it, if any.

    To stop neighbours from swapping shards indefinitely, moves alternate by priority (``standing``:
    degree, then hash). On even iterations a node may only move to a shard with a higher-priority
    neighbour, and on odd iterations only to a shard without one. Requests are binned by gain and
    hashed into ``num_buckets`` buckets (``lot``) so that a subset can be approved.
    """
    neighbour_shards = nodes.selectExpr(
        "node AS neighbour", "shard AS home", "standing AS host"
    )
    shard_weights = (
        salted_join(edges, neighbour_shards, ["neighbour"], spread_by=["node"])
        .groupBy("node", "home")
        .agg(F.sum("weight").alias("pull"), F.max("host").alias("host"))
    )
    is_same_shard = F.col("home") == F.col("shard")
    is_candidate = ~is_same_shard & (
        (F.col("host") > F.col("standing")) == (iteration % 2 == 0)
    )
    gain = F.col("best.pull") - F.col("held")
    return (
        nodes.join(shard_weights, "node")
        .groupBy(*nodes.columns)
        .agg(
            F.sum(F.when(is_same_shard, F.col("pull")).otherwise(0)).alias("held"),
            F.sum(F.when(~is_same_shard, F.col("pull")).otherwise(0)).alias("cut"),
            F.max(F.when(is_candidate, F.struct("pull", -F.col("home"), "home"))).alias(
                "best"
            ),
        )
        .select(
            *nodes.columns,
            "cut",
            F.when(gain > 0, F.col("best.home")).alias("target"),
            gain.alias("gain"),
            F.least(F.floor(F.log(4.0, gain + 1)), F.lit(3))
            .cast("int")
            .alias("gain_level"),
            F.pmod(F.xxhash64("node", F.lit(iteration)), F.lit(num_buckets))
            .cast("int")
            .alias("lot"),
        )
    )


def approve_moves(
    requests: Sequence[Row], loads: Sequence[int], min_load: float, max_load: float
) -> tuple[list[Row], list[int]]:
    """Return the move requests that can be applied together, and the resulting shard loads.

    All requests start out approved, which allows exchanges among any number of shards. While a
    shard is overloaded or underloaded, its request with the lowest gain per byte is revoked. A
    shard that was already out of bounds may remain so, but never gets worse.
    """
    requests = sorted(
        requests, key=lambda request: (-request.gain / request.bytes, request)
    )
    incoming = [[] for _ in loads]
    outgoing = [[] for _ in loads]
    new_loads, approved = list(loads), set(requests)
    for request in requests:
        incoming[request.target].append(request)
        outgoing[request.shard].append(request)
        new_loads[request.target] += request.bytes
        new_loads[request.shard] -= request.bytes

    pending_shards = list(range(len(loads)))
    while pending_shards:
        shard = pending_shards.pop()
        is_overloaded = new_loads[shard] > max(max_load, loads[shard])
        if is_overloaded or new_loads[shard] < min(min_load, loads[shard]):
            request = (incoming if is_overloaded else outgoing)[shard].pop()
            if request in approved:
                approved.remove(request)
                new_loads[request.target] -= request.bytes
                new_loads[request.shard] += request.bytes
            pending_shards += [request.shard, request.target]
    return [request for request in requests if request in approved], new_loads
