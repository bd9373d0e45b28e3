"""Tests that each pipeline stage handles its injected cases and leaves other documents unchanged."""

from __future__ import annotations

import hashlib
import zlib
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from booktally.frames import create_local_dataframe
from booktally.llm import queries
from booktally.scaling.execution import materialize
from tests.comparing import rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    random_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    rng = Random(6)
    path = tmp_path_factory.mktemp("corpus")
    benchmark_text = random_text(rng, 30)
    passage = random_text(rng, 60)
    long_line = random_text(rng, 3000)
    corpus = [(n, f"{random_text(rng, 40)}\n{random_text(rng, 40)}") for n in range(60)]
    # "xyzzy" is a placeholder for a toxic term.
    corpus += [(n, f"xyzzy {random_text(rng, 50)} xyzzy") for n in range(100, 120)]
    corpus += [
        (200, f"first\n{passage}"),
        (201, f"second\n{passage}"),
        (202, corpus[0][1]),
    ]
    corpus += [
        (300, long_line),
        (301, f"{long_line} more"),
        (400, f"{random_text(rng, 9)} {benchmark_text}"),
    ]
    tables = {
        "documents": with_conflicting_columns(
            documents(spark, corpus + make_edge_case_rows()).withColumn(
                "n_chars", F.length("text")
            )
        ),
        "labels": create_local_dataframe(
            spark, [(n, int(n >= 100)) for n in range(115)], "doc_id long, toxic int"
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, benchmark_text)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(path / f"{name}.parquet"))
    return str(path)


def test_each_stage_removes_expected_documents(spark, folder):
    docs_df = queries.read_table(spark, folder, "documents")
    removed = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, folder))
        assert filtered_df.dtypes == docs_df.dtypes
        removed[name] = Counter(rows(docs_df, "doc_id")) - Counter(
            rows(filtered_df, "doc_id")
        )
        docs_df = filtered_df
    assert {
        name: {doc_id for (doc_id,) in removed_rows}
        for name, removed_rows in removed.items()
    } == {
        "toxicity": set(range(100, 120)),
        "line_dedup": {202},
        "simhash_near_dedup": {301, 1001, 1002, None, -1000},
        "decontamination": {400},
    }
    assert rows(docs_df.where("doc_id = 201"), "text", "n_chars", "removed_lines") == [
        ("second", 6, "mine")
    ]
    plan_df = corpus_pipeline.packing(spark, docs_df, folder)
    assert Counter(rows(plan_df.where("piece = 0"), "doc_id")) == Counter(
        rows(docs_df, "doc_id")
    )


def test_pipeline_handles_empty_corpus(spark, folder, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        queries.read_table(spark, folder, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_pii_report_includes_digest_of_pattern_spans(spark, tmp_path):
    # Synthetic contact details.
    corpus = [(1, "é a@b.example or +4222222222222 at 192.0.2.1"), (2, None)]
    documents(spark, corpus).write.parquet(f"{tmp_path}/documents.parquet")
    spans = "email:2:13,phone:17:31,card:18:31,ip:35:44"
    assert sorted(rows(queries.personal_data(spark, str(tmp_path)))) == [
        (1, 1, 1, 1, 1, hashlib.sha256(spans.encode()).hexdigest(), spans),
        (2, 0, 0, 0, 0, hashlib.sha256(b"").hexdigest(), ""),
    ]


def test_predicts_toxicity_of_held_out_sample_documents(spark, samples):
    data_dir = str(samples / "sf0.1")
    scores_df = queries.toxicity_scores(spark, data_dir)
    labelled_rows = scores_df.join(
        queries.read_table(spark, data_dir, "labels"), "doc_id"
    ).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        for row in labelled_rows
    )
    confusion_matrix = Counter(
        (row.toxic, row.predicted) for row in labelled_rows if row.held_out
    )
    assert (
        confusion_matrix[1, 1] > 9 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] > 99 * confusion_matrix[0, 1]
    )
