"""Test the Merkle manifest against a pure-Python reference implementation."""

from __future__ import annotations

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe
from booktally.llm.merkle import (
    audit,
    compute_root_from_proof,
    leaf_digest,
    build_merkle_manifest,
)
from tests.comparing import assert_same_rows, rows
from tests.llm.corpora import make_edge_case_rows, random_text, with_conflicting_columns

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*texts: str) -> str:
    return sha256("".join(texts).encode()).hexdigest()


def compute_leaf_hash(row: tuple) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(nodes: list[str], arity: int) -> tuple[str, list[list[dict]]]:
    """Return the root hash and the inclusion proof for each leaf."""
    positions, proofs = range(len(nodes)), [[] for _ in nodes]
    while len(nodes) > 1:
        sibling_groups = [
            nodes[start : start + arity] for start in range(0, len(nodes), arity)
        ]
        for proof, position in zip(proofs, positions):
            siblings, offset = sibling_groups[position // arity], position % arity
            proof.append(
                {
                    "before": "".join(siblings[:offset]),
                    "after": "".join(siblings[offset + 1 :]),
                }
            )
        nodes, positions = [digest(*siblings) for siblings in sibling_groups], [
            position // arity for position in positions
        ]
    return nodes[0], proofs


def reference_manifest(input_rows: list[tuple], arity: int = 8) -> list[tuple]:
    """Return each row with its leaf hash, partition subroot, root hash and inclusion proof."""
    langs = sorted(
        {row[2] for row in input_rows},
        key=lambda x: (x is not None, (x or "").encode()),
    )
    sorted_rows = sorted(
        input_rows,
        key=lambda row: (row[0] is not None, row[0] or 0, compute_leaf_hash(row)),
    )
    partitions = [[row for row in sorted_rows if row[2] == lang] for lang in langs]
    subtrees = [
        build_merkle_tree([compute_leaf_hash(row) for row in partition], arity)
        for partition in partitions
    ]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], arity
    )
    return [
        (row, compute_leaf_hash(row), subroot, root, proof + subroot_proof)
        for partition, (subroot, proofs), subroot_proof in zip(
            partitions, subtrees, subroot_proofs
        )
        for row, proof in zip(partition, proofs)
    ]


def corpus() -> list[tuple]:
    """Build a test corpus that includes the edge-case rows.

    Partition sizes are close to powers of 8, and there are more partitions than fit under one node.
    """
    rng = Random(3)
    partition_sizes = {
        None: 9,
        "": 1,
        "de": 8,
        "en": 600,
        "Z": 64,
        "é": 65,
        "～": 2,
        "😀": 17,
        "a": 7,
    }
    langs = [lang for lang, size in partition_sizes.items() for _ in range(size)]
    doc_ids = rng.sample(range(-2000, 900), len(langs))
    sources = ["web", "", None]
    regular_rows = [
        (n, rng.choice(sources), lang, 5, random_text(rng, 2))
        for n, lang in zip(doc_ids, langs)
    ]
    return regular_rows + [
        (doc_id, "Odd", "odd", None, text) for doc_id, text in make_edge_case_rows()
    ]


def assert_matches_reference(
    manifest_df, input_rows: list[tuple], arity: int = 8
) -> None:
    expected = [(row[0], *rest) for row, *rest in reference_manifest(input_rows, arity)]
    assert_same_rows(rows(manifest_df), expected)


def test_manifest_matches_reference_and_all_proofs_verify(spark):
    input_rows = corpus()
    input_df = with_conflicting_columns(
        create_local_dataframe(spark, input_rows, SCHEMA)
    ).repartition(5)
    manifest_df = build_merkle_manifest(
        input_df.withColumns({"tree": F.lit(1), "digest": F.lit(2)})
    ).cache()
    assert_matches_reference(manifest_df, input_rows)
    assert manifest_df.where(
        compute_root_from_proof(F.col("leaf"), F.col("proof")) != F.col("root")
    ).isEmpty()
    manifest_df.unpersist()


def test_partitions_split_across_tasks_produce_same_tree(
    spark, configure, nothing_fits_broadcast
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    input_rows = corpus()
    assert_matches_reference(
        build_merkle_manifest(
            create_local_dataframe(spark, input_rows[::-1], SCHEMA), arity=5
        ),
        input_rows,
        5,
    )


def test_single_leaf_is_root_and_empty_input_returns_no_rows(spark):
    input_df = create_local_dataframe(spark, [(7, None, "en", 1, "é")], SCHEMA)
    leaf = digest("1:7", "-", "2:en", "1:1", "2:é")
    assert rows(build_merkle_manifest(input_df, carry=["lang"])) == [
        (7, "en", leaf, leaf, leaf, [])
    ]
    assert rows(build_merkle_manifest(input_df.limit(0))) == []


def test_leaf_digest_encodes_field_boundaries_unambiguously(spark):
    pairs = [
        ("ab", ""),
        ("a", "b"),
        ("", "ab"),
        ("ab", None),
        ("ab", "-"),
        ("1:a", "b"),
    ]
    digests_df = create_local_dataframe(spark, pairs, "x string, y string").select(
        leaf_digest("x", "y")
    )
    assert len(set(rows(digests_df))) == len(pairs)


def test_audit_reports_changes_and_detects_forged_manifest_entry(spark):
    input_rows = [
        (doc_id, "web", "en", 1, text) for doc_id, text in enumerate("abcdef")
    ]
    manifest_df = build_merkle_manifest(
        create_local_dataframe(spark, input_rows, SCHEMA)
    )
    root = reference_manifest(input_rows)[0][3]
    altered = (*input_rows[1][:4], "B")
    forged = (*input_rows[2][:4], "C")
    added = (9, *input_rows[0][1:])
    tampered_df = create_local_dataframe(
        spark,
        [input_rows[0], altered, forged, input_rows[4], *input_rows[4:], added],
        SCHEMA,
    )
    forged_leaf_col = F.when(F.col("doc_id") == 2, compute_leaf_hash(forged)).otherwise(
        F.col("leaf")
    )
    assert dict(
        rows(audit(tampered_df, manifest_df.withColumn("leaf", forged_leaf_col), root))
    ) == {
        0: "intact",
        1: "altered",
        2: "altered",
        3: "missing",
        4: "altered",
        5: "intact",
        9: "added",
    }


def test_rejects_arity_below_two(spark):
    with pytest.raises(ValueError):
        build_merkle_manifest(create_local_dataframe(spark, [], SCHEMA), arity=1)
