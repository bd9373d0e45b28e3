"""Detect and mask PII with a skip-chain conditional random field (CRF).

Regex patterns find PII that can be validated. The CRF labels each word from its shape, its
neighbours and the pattern matches, and passes messages between mentions of the same name or number
across the whole text. This detects every occurrence of a surname once it has appeared after "Mr",
and a phone number that is repeated without its prefix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import cycle, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.llm.batches import share, sanitize_text, with_text_udf_columns
from booktally.llm.pii_examples import generate_labelled_example
from booktally.llm.pii_graph import MentionGraph, create_untrained_crf
from booktally.llm.pii_patterns import PII_KINDS, find_pattern_spans
from booktally.llm.skew import bounded_sample
from booktally.llm.skip_chain import SkipChainCRF
from booktally.llm.training import Adam, train_and_average_parameters

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, by_pattern: boolean>>"
)
_TRAINING_TASKS = 4
_BATCHES, _TEXTS_PER_BATCH, _EPOCHS = 40, 16, 6
_LEARNING_RATE, _WEIGHT_DECAY = 0.3, 0.002


def train_pii_model(documents: DataFrame, sample_size: int = 2000) -> SkipChainCRF:
    """Train the CRF on up to ``sample_size`` texts, labelled by ``generate_labelled_example``.

    Each task runs gradient descent on one partition, and the resulting weights are averaged.
    Synthetic mentions provide training data even with few or no documents.
    """
    sampled_ids = bounded_sample(
        documents.select("doc_id").distinct(), "doc_id", sample_size
    )
    texts_df = (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_ids), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(sanitize_text()).alias("text"))
    )
    partition_id = F.pmod(F.xxhash64("doc_id"), F.lit(_TRAINING_TASKS)).cast("int")
    partitioned_df = texts_df.repartitionById(
        _TRAINING_TASKS, partition_id
    ).sortWithinPartitions("doc_id")
    crf = create_untrained_crf()
    avg_parameters = train_and_average_parameters(partitioned_df, _train_partition)
    crf.parameters[:] = (
        _train_partition(iter([]))[0] if avg_parameters is None else avg_parameters
    )
    return crf


def detect_pii(documents: DataFrame, model: SkipChainCRF) -> DataFrame:
    """Add ``spans``, the PII in each text, sorted by ``start`` and then by ``PII_KINDS`` order.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``by_pattern``
    flag. Pattern spans are always retained and may overlap if their kinds differ. The model only
    adds spans outside them, and resolves ties as non-PII. Null or empty text yields no spans. All
    rows (including duplicates) and columns are preserved, with no shuffle.
    """
    detect_batch = partial(_detect_spans, model=share(documents.sparkSession, model))
    return with_text_udf_columns(documents, detect_batch, f"spans {_SPANS_SCHEMA}")


def mask_pii(text: Column, spans: Column) -> Column:
    """Replace each span with its kind in brackets. Overlapping spans merge under the first kind."""

    def mask_span(acc: Column, span: Column) -> Column:
        gap_text = F.substring(text, acc["end"] + 1, span["start"] - acc["end"])
        masked = F.concat(
            acc["text"], gap_text, F.lit("["), F.upper(span["kind"]), F.lit("]")
        )
        return F.struct(
            F.when(span["start"] >= acc["end"], masked)
            .otherwise(acc["text"])
            .alias("text"),
            F.greatest(acc["end"], span["end"].cast("int")).alias("end"),
        )

    return F.aggregate(
        spans,
        F.struct(F.lit("").alias("text"), F.lit(0).alias("end")),
        mask_span,
        lambda acc: F.concat(acc["text"], F.substr(text, acc["end"] + 1)),
    )


def _detect_spans(column: pa.Array, model: Broadcast) -> dict:
    texts = column.to_pylist()
    pattern_spans_by_text = [find_pattern_spans(text) for text in texts]
    mention_graph = MentionGraph(texts, pattern_spans_by_text)
    labels = model.value.marginals(mention_graph.graph).argmax(axis=1)
    spans = []
    for pattern_spans, model_spans in zip(
        pattern_spans_by_text, mention_graph.new_spans(labels)
    ):
        merged = sorted(
            [(*span, True) for span in pattern_spans]
            + [(*span, False) for span in model_spans]
        )
        spans.append(
            [
                (PII_KINDS[kind], start, end, by_pattern)
                for start, kind, end, by_pattern in merged
            ]
        )
    return {"spans": spans}


def _train_partition(batches: Iterator[pa.RecordBatch]) -> tuple[np.ndarray, int]:
    texts = [text for batch in batches for text in batch["text"].to_pylist()] or [""]
    task_context = TaskContext.get()
    rng = Random(task_context.partitionId() if task_context else 0)
    text_iter = cycle(texts)
    minibatches = []
    for _ in range(max(_BATCHES, -(-len(texts) // _TEXTS_PER_BATCH))):
        examples = [
            generate_labelled_example(text, rng)
            for text in islice(text_iter, _TEXTS_PER_BATCH)
        ]
        augmented_texts, spans = zip(*examples)
        mention_graph = MentionGraph(
            augmented_texts, [find_pattern_spans(text) for text in augmented_texts]
        )
        minibatches.append((mention_graph.graph, mention_graph.labels(spans)))

    crf = create_untrained_crf()
    optimiser = Adam(crf.parameters)
    total_steps = _EPOCHS * len(minibatches)
    for step, (graph, labels) in enumerate(minibatches * _EPOCHS):
        gradient = crf.gradient(graph, labels) + _WEIGHT_DECAY * crf.parameters
        optimiser.step(gradient, _LEARNING_RATE * (1 - step / total_steps))
    return crf.parameters, len(texts)
