"""Build a Merkle manifest for a dataset: a root hash and an inclusion proof for every row.

Each partition of the dataset, such as a language, has a tree over its row digests, and a top-level
tree over those subroots produces the root. Digests are lower-case hexadecimal SHA-256. Each group
of up to ``arity`` consecutive nodes has one parent, the digest of their concatenated digests.

Each level takes one window pass. Lags and leads at fixed offsets fetch a node's neighbours, its
position in the group and the group size mask out non-siblings, and the first row of each group
becomes the parent. Window partitions span a few groups and join keys only one, so skewed partition
sizes are not a problem.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from booktally.functions.numbers import as_column
from booktally.scaling.execution import materialize
from booktally.scaling.joins import lookup_join
from booktally.scaling.ranking import with_distributed_row_number

ARITY = 8
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_RUNS_PER_WINDOW = 32
_PROOF_SCHEMA = "array<struct<before:string,after:string>>"
_RESULT_COLUMNS = ("leaf", "subroot", "root", "proof")


def build_merkle_manifest(
    df: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
    partition_col: str = "lang",
    arity: int = ARITY,
    *,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Return each row's ``key``, ``carry`` columns, ``leaf``, ``subroot``, ``root`` and ``proof``.

    The proof has one step per level from leaf to root, with the digests of the siblings ``before``
    and ``after`` the node. A level's only node is the root of its tree, but a trailing group of one
    node is still hashed.

    Partitions are sorted bytewise and their leaves by key, both ascending with nulls first. Ties
    are broken by digest and each duplicate row gets its own leaf, so the root is independent of row
    order. Null and empty fields hash differently, and texts are never truncated. Other columns are
    ignored, and output columns replace ``carry`` columns of the same name. Empty input returns an
    empty DataFrame.
    """
    if arity < 2:
        raise ValueError("A node needs room for at least 2 children.")
    passthrough_cols = [
        name for name in dict.fromkeys([key, *carry]) if name not in _RESULT_COLUMNS
    ]
    # The prefix distinguishes null from empty partition values and keeps the join key non-null.
    tree_id = F.coalesce(
        F.concat(F.lit("="), F.col(partition_col).cast("string")), F.lit("")
    )
    leaves = df.select(
        tree_id.alias("tree"),
        F.col(key).alias("key"),
        leaf_digest(*fields).alias("digest"),
        F.struct(*passthrough_cols).alias("row"),
    )
    lower_levels, subroots = _build_tree_levels(leaves, arity)
    upper_levels, root = _build_tree_levels(
        subroots.selectExpr("'' AS tree", "tree AS key", "digest"), arity
    )

    root_path = F.struct(
        F.col("digest").alias("root"), F.array().cast(_PROOF_SCHEMA).alias("proof")
    )
    subroot_paths = _build_proof_paths(
        upper_levels, root.withColumn("path", root_path)
    ).select(
        F.col("key").alias("tree"),
        F.lit(0).alias("place"),
        F.col("path").withField("subroot", F.col("digest")).alias("path"),
    )
    return _build_proof_paths(lower_levels, subroot_paths).select(
        "row.*",
        F.col("digest").alias("leaf"),
        "path.subroot",
        "path.root",
        "path.proof",
    )


def audit(
    df: DataFrame,
    manifest: DataFrame,
    root: str,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    key: str = "doc_id",
) -> DataFrame:
    """Verify a copy of the dataset against its manifest and return a ``status`` for each ``key``.

    Only ``root`` is trusted. A key is ``intact`` if its rows match the manifest exactly, including
    duplicate counts, and their proofs resolve to the root. Otherwise it is ``added``, ``missing``
    or ``altered``. Null keys are grouped together.
    """
    leaf = F.col("leaf")
    actual_df = df.select(F.col(key).alias("key"), leaf_digest(*fields).alias("leaf"))
    is_valid_proof = compute_root_from_proof(leaf, F.col("proof")).eqNullSafe(root)
    expected_df = manifest.select(
        F.col(key).alias("key"), leaf, is_valid_proof.alias("proven")
    )
    status = (
        F.when(F.sum("listed") == 0, "added")
        .when(F.sum("present") == 0, "missing")
        .when(F.every(F.expr("present = listed AND listed = proven")), "intact")
        .otherwise("altered")
    )
    return (
        actual_df.unionByName(expected_df, allowMissingColumns=True)
        .groupBy("key", "leaf")
        .agg(
            F.count_if(F.col("proven").isNull()).alias("present"),
            F.count("proven").alias("listed"),
            F.count_if("proven").alias("proven"),
        )
        .groupBy("key")
        .agg(status)
        .toDF(key, "status")
    )


def leaf_digest(*fields: Column | str) -> Column:
    """Hash the fields, each serialised as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    texts = (as_column(field).cast("string") for field in fields)
    length_prefixed = (
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    )
    return _digest(*(F.coalesce(field, F.lit("-")) for field in length_prefixed))


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the root hash from a leaf and its inclusion proof."""
    return F.aggregate(
        proof, leaf, lambda node, step: _digest(step["before"], node, step["after"])
    )


def proof_siblings(proof: Column) -> Column:
    """Concatenate all sibling digests in a proof, level by level and from left to right."""
    return F.concat_ws(
        "", F.transform(proof, lambda step: F.concat(step["before"], step["after"]))
    )


def _build_tree_levels(
    leaves: DataFrame, arity: int
) -> tuple[list[DataFrame], DataFrame]:
    """Return the materialized levels of each ``tree``, leaves first, and the tree roots.

    ``place`` is a node's 0-based index among the ``width`` nodes at that level of its tree.
    """
    leaves = materialize(leaves)
    widths = materialize(leaves.groupBy("tree").agg(F.count("*").alias("width")))
    max_width = widths.agg(F.max("width")).first()[0] or 1
    numbered_leaves = with_distributed_row_number(
        leaves, ["tree"], ["key", "digest"], "place"
    )
    nodes = lookup_join(numbered_leaves, widths, ["tree"], spread_by=["place"])
    nodes = nodes.withColumn("place", F.col("place") - 1)
    levels = []
    while not levels or arity ** len(levels) < max_width:
        levels.append(materialize(_with_siblings(nodes, arity)))
        nodes = _build_parent_level(levels[-1], arity)
    return levels, nodes


def _with_siblings(nodes: DataFrame, arity: int) -> DataFrame:
    """Add each node's ``parent`` index and the sibling digests ``before`` and ``after`` it."""
    child_index = F.col("place") % arity
    group_size = F.least(F.lit(arity), F.col("width") - (F.col("place") - child_index))
    window = Window.partitionBy(
        "tree", _divide_position(arity * _RUNS_PER_WINDOW)
    ).orderBy("place")
    offsets = range(1, arity)
    before = (
        F.when(child_index >= n, F.lag("digest", n).over(window))
        for n in reversed(offsets)
    )
    after = (
        F.when(child_index + n < group_size, F.lead("digest", n).over(window))
        for n in offsets
    )
    return nodes.withColumns(
        {
            "parent": _divide_position(arity),
            "before": F.concat_ws("", *before),
            "after": F.concat_ws("", *after),
        }
    )


def _build_parent_level(level: DataFrame, arity: int) -> DataFrame:
    """Build the next level up. A tree already reduced to one node keeps its digest unchanged."""
    parent_digest = F.when(F.col("width") > 1, _digest("digest", "after")).otherwise(
        F.col("digest")
    )
    return level.where(F.col("place") % arity == 0).select(
        "tree",
        F.col("parent").alias("place"),
        F.expr(f"(width - 1) DIV {arity} + 1").alias("width"),
        parent_digest.alias("digest"),
    )


def _build_proof_paths(levels: Sequence[DataFrame], roots: DataFrame) -> DataFrame:
    """Propagate ``path`` from the roots down, prepending each node's step, and return the leaves."""
    nodes, path = roots, F.col("path")
    extended_path = path.withField(
        "proof", F.concat(F.array(F.struct("before", "after")), path["proof"])
    )
    for level in reversed(levels):
        # Force a sort-merge join: paths share most of their digests, so they are far larger than
        # their compressed size suggests.
        parents = nodes.select("tree", F.col("place").alias("parent"), path).hint(
            "merge"
        )
        nodes = level.join(parents, ["tree", "parent"]).withColumn(
            "path", F.when(F.col("width") > 1, extended_path).otherwise(path)
        )
    return nodes


def _divide_position(divisor: int) -> Column:
    return F.expr(f"place DIV {divisor}")


def _digest(*texts: Column | str) -> Column:
    return F.sha2(F.concat(*texts), 256)
