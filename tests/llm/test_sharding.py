"""Tests that shards are balanced, have contiguous slots and co-locate linked documents."""

from __future__ import annotations

from collections import Counter, defaultdict
from random import Random

from pyspark.sql import Row

from booktally.frames import create_local_dataframe
from booktally.llm.sharding import (
    approve_moves,
    shard_documents,
    build_shared_line_links,
    propose_moves,
    write_shards,
)
from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


def get_shard_sizes(assignments: list[Row]) -> list[int]:
    """Return each shard's size in bytes, asserting that its slots are contiguous."""
    shards = defaultdict(list)
    for row in assignments:
        shards[row.shard].append(row)
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [sum(row.size for row in shard_rows) for shard_rows in shards.values()]


def test_approved_moves_respect_load_bounds():
    MoveRequest = Row("shard", "target", "bytes", "gain")
    cyclic_moves = [
        MoveRequest(0, 1, 50, 1.0),
        MoveRequest(1, 2, 50, 1.0),
        MoveRequest(2, 0, 52, 1.0),
    ]
    assert approve_moves(cyclic_moves, [100] * 3, 95, 105)[1] == [102, 100, 98]
    for seed in range(200):
        rng = Random(seed)
        requests = [
            MoveRequest(*rng.sample(range(4), 2), rng.randint(1, 20), rng.random())
            for _ in range(30)
        ]
        approved, new_loads = approve_moves(requests, [100, 100, 130, 70], 90, 110)
        load_deltas = Counter()
        for move in approved:
            load_deltas.update({move.shard: -move.bytes, move.target: move.bytes})
        assert new_loads == [
            load + load_deltas[shard] for shard, load in enumerate([100, 100, 130, 70])
        ]
        assert all(90 <= load <= 110 for load in new_loads[:2])
        assert 90 <= new_loads[2] <= 130 and 70 <= new_loads[3] <= 110


def test_proposed_moves_match_brute_force(spark):
    rng = Random(3)
    shard_by_node = {node: rng.randrange(4) for node in range(60)}
    weights = {
        tuple(sorted(rng.sample(range(60), 2))): rng.randint(1, 3) for _ in range(200)
    }
    edges = [
        (*endpoints, float(weights[pair]))
        for pair in weights
        for endpoints in (pair, pair[::-1])
    ]
    nodes = [(node, 1, shard, float(node)) for node, shard in shard_by_node.items()]
    nodes = create_local_dataframe(
        spark, nodes, "node long, bytes long, shard int, standing double"
    )
    links_df = create_local_dataframe(
        spark, edges, "node long, neighbour long, weight double"
    )

    def cut_weight(node: int, shard: int) -> float:
        return sum(
            weight
            for src, dst, weight in edges
            if src == node and shard_by_node[dst] != shard
        )

    for sweep in (0, 1):
        expected = {}
        for node in {src for src, _, _ in edges}:
            higher_neighbour_shards = {
                shard_by_node[dst]
                for src, dst, _ in edges
                if src == node and dst > node
            }
            allowed = [
                shard
                for shard in range(4)
                if (shard in higher_neighbour_shards) == (sweep == 0)
            ]
            best = min(
                [shard_by_node[node], *allowed],
                key=lambda shard: cut_weight(node, shard),
            )
            expected[node] = [
                cut_weight(node, shard_by_node[node]),
                None if best == shard_by_node[node] else best,
            ]
        actual = rows(propose_moves(nodes, links_df, 1, sweep), "node", "cut", "target")
        assert {node: rest for node, *rest in actual} == expected


def test_label_propagation_cuts_few_links_and_balances_shard_sizes(spark):
    rng = Random(1)
    corpus = [(n, random_text(rng, rng.randint(5, 40))) for n in range(4000)]
    community_links = [
        (src, dst, 1.0) for src in range(1500) for dst in range(src - src % 5, src)
    ]
    invalid_links = [
        (1, None, 1.0),
        (2, 99_999, 1.0),
        (3, 3, 1.0),
        (4, 3000, None),
        (5, 3001, -1.0),
    ]
    links_df = create_local_dataframe(
        spark,
        community_links + invalid_links,
        "doc_id long, other_id long, weight double",
    )
    assignments = shard_documents(documents(spark, corpus), 8, links=links_df).collect()
    shard_by_doc = {row.doc_id: row.shard for row in assignments}
    loads = get_shard_sizes(assignments)
    assert len(assignments) == len(shard_by_doc) == 4000 and set(
        shard_by_doc.values()
    ) == set(range(8))
    assert max(loads) < 1.01 * min(loads)
    assert sum(
        shard_by_doc[src] != shard_by_doc[dst] for src, dst, _ in community_links
    ) < 0.2 * len(community_links)


def test_documents_sharing_a_line_link_to_first_document(spark):
    line = "x" * 200
    corpus = [(n, f"short\n{line}\n{n}\n{line}") for n in range(5)] + [(9, "short")]
    assert sorted(rows(build_shared_line_links(documents(spark, corpus)))) == [
        (n, 0, 1) for n in range(1, 5)
    ]


def test_duplicates_are_colocated_unless_they_exceed_shard_size(spark, tmp_path):
    rng = Random(2)
    texts = [random_text(rng, 10) for _ in range(600)]
    corpus = [
        *enumerate(texts + texts[1:100] + texts[:1] * 400),
        *make_edge_case_rows(5000, long_words=300),
    ]
    write_shards(
        with_conflicting_columns(documents(spark, corpus)), str(tmp_path / "out"), 8
    )
    assignments = spark.read.parquet(str(tmp_path / "out")).collect()
    assert Counter((row.doc_id, row.text) for row in assignments) == Counter(corpus)
    assert all(row.size == len((row.text or "").encode()) + 1 for row in assignments)
    assert {row.node for row in assignments} == {"mine"}
    shards_per_text = Counter(
        text for text, _ in {(row.text, row.shard) for row in assignments}
    )
    assert shards_per_text.pop(texts[0]) <= 4 and set(shards_per_text.values()) == {1}
    assert max(get_shard_sizes(assignments)) < 1.04 * min(get_shard_sizes(assignments))


def test_empty_input_returns_no_rows(spark):
    assert shard_documents(documents(spark, [])).collect() == []
