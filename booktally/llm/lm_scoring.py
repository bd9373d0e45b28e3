"""Train a small self-attention language model on a full corpus and score documents with it.

Every training token is counted and trained on. Documents are hash-partitioned into shards; each
task runs gradient descent on one shard, and the tasks' weights are averaged. Shards are processed
in rounds that grow eightfold, each initialised from the previous round's average, because parameter
averaging only works well for networks that have already converged on the same features.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from booktally.llm.attention import NetworkConfig, AttentionNetwork, ContextWindows
from booktally.llm.batches import share, split_batches, with_text_udf_columns
from booktally.llm.subwords import (
    ENCODING_BYTES,
    SubwordEncoder,
    pack_binary_array,
    unpack_binary_array,
)
from booktally.llm.training import Adam, RowRmsProp, train_and_average_parameters
from booktally.scaling.execution import materialize

_SHARD_GROWTH_FACTOR = 8
_MAX_SHARDS = _SHARD_GROWTH_FACTOR**6
# After warm-up, a larger batch size acts like a lower learning rate (Smith et al., 2018).
_TOKENS_PER_FIRST_STEP = 2048
_TOKENS_PER_LATER_STEP = 8192
_SCORING_BATCH_TOKENS = 2**15


@dataclass(frozen=True)
class EncodedDocuments:
    """Documents with ``text`` replaced by ``subwords``, so that tokenisation runs only once.

    Token ids are packed into bytes. Each document ends with ``end_id``, the first id after the
    vocabulary.
    """

    rows: DataFrame
    end_id: int

    @classmethod
    def of(
        cls, documents: DataFrame, tokenizer_path: str | None = None
    ) -> EncodedDocuments:
        """Tokenise and materialize all rows. Null or empty text encodes to just the end id."""
        encoder = SubwordEncoder(tokenizer_path)
        broadcast_encoder = share(documents.sparkSession, encoder)
        end_id = encoder.vocabulary_size

        def encode(texts: pa.Array) -> dict:
            ids, offsets = broadcast_encoder.value.encode(texts, end_id)
            packed = pack_binary_array(ids.astype(np.min_scalar_type(end_id)), offsets)
            return {"subwords": packed.cast(pa.binary())}

        encoded_df = with_text_udf_columns(documents, encode, "subwords binary")
        return cls(materialize(encoded_df.drop("text")), end_id)

    def where(self, condition: Column) -> EncodedDocuments:
        """Return the documents that match the condition."""
        return EncodedDocuments(self.rows.where(condition), self.end_id)


def train_language_model(
    documents: EncodedDocuments,
    architecture: NetworkConfig = NetworkConfig(),
    *,
    shard_tokens: int = 4_000_000,
    first_shard_passes: int = 2,
    learning_rate: float = 0.02,
) -> AttentionNetwork:
    """Train on the full text of every document, with about ``shard_tokens`` tokens per task.

    Regardless of corpus size, the network warms up for ``first_shard_passes`` epochs on the first
    shard, then trains for one epoch on each remaining shard. The result is independent of row order
    and partitioning. Duplicate rows count each time, and empty input gives a uniform model.
    """
    spark = documents.rows.sparkSession
    id_type = np.min_scalar_type(documents.end_id)
    # The ``draw`` hash determines a document's shard and its order within that shard.
    encoded = documents.rows.selectExpr(
        "xxhash64(doc_id, subwords) AS draw", "subwords AS ids"
    )
    counts = _count_subwords(encoded, id_type, documents.end_id + 1)
    network = AttentionNetwork(counts, architecture)

    total_tokens = int(counts.sum())
    num_shards = min(-(-total_tokens // shard_tokens), _MAX_SHARDS)
    start_shard = 0
    while start_shard < num_shards:
        end_shard = min(max(start_shard * _SHARD_GROWTH_FACTOR, 1), num_shards)
        partition_id = (F.pmod("draw", F.lit(num_shards)) - start_shard).cast("int")
        round_df = encoded.where(
            partition_id.between(0, end_shard - start_shard - 1)
        ).repartitionById(end_shard - start_shard, partition_id)
        train_fn = partial(
            _train_shard,
            start=share(spark, network),
            id_type=id_type,
            epochs=1 if start_shard else first_shard_passes,
            step_tokens=(
                _TOKENS_PER_LATER_STEP if start_shard else _TOKENS_PER_FIRST_STEP
            ),
            expected_tokens=total_tokens / num_shards,
            learning_rate=learning_rate,
        )
        averaged_params = train_and_average_parameters(
            round_df.sortWithinPartitions("draw"), train_fn
        )
        if averaged_params is not None:
            network.parameters = averaged_params
        start_shard = end_shard
    return network


def score_documents(
    documents: EncodedDocuments, network: AttentionNetwork
) -> DataFrame:
    """Replace ``subwords`` with its token count (``n_subwords``) and log10 probability (``score``).

    Both include the end token, which is the only token of a null or empty text. Texts are never
    truncated. All rows are preserved, including duplicates and those with a null id. Other columns
    pass through unless they share a name with an output column. No shuffle is needed, and empty
    input returns an empty DataFrame.
    """
    broadcast_network = share(documents.rows.sparkSession, network)
    id_type = np.min_scalar_type(documents.end_id)

    def score_batch(packed: pa.Array) -> dict:
        ids, offsets = unpack_binary_array(packed, id_type)
        return {
            "n_subwords": np.diff(offsets),
            "score": compute_log10_scores(broadcast_network.value, ids, offsets),
        }

    scored_df = with_text_udf_columns(
        documents.rows,
        score_batch,
        "n_subwords long, score double",
        source=F.col("subwords"),
    )
    return scored_df.drop("subwords")


def compute_log10_scores(
    network: AttentionNetwork, ids: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Compute the log10 probability of each document in a flat id array using sliding windows."""
    context = network.architecture.context
    stride = network.architecture.stride
    windows = ContextWindows.over(offsets, context, stride)
    overlaps = windows.first_scored - windows.starts
    window_scores = np.zeros(len(windows.starts))
    for overlap in np.unique(overlaps):
        window_indices = np.flatnonzero(overlaps == overlap)
        for batch_indices in _iter_batches(
            window_indices, context, _SCORING_BATCH_TOKENS
        ):
            inputs, targets, mask = windows.batch(ids, batch_indices, context)
            log_probs = network.log_probabilities(inputs, targets, overlap)
            window_scores[batch_indices] = np.einsum(
                "ij,ij->i", log_probs, mask[:, overlap:]
            )
    return np.bincount(windows.documents, window_scores) / math.log(10)


def _count_subwords(
    encoded: DataFrame, id_type: np.dtype, vocab_size: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in split_batches(batches, "ids", ENCODING_BYTES):
            counts += np.bincount(
                unpack_binary_array(batch["ids"], id_type)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = encoded.select("ids").mapInArrow(
        count_partition, "id long, count long"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    counts = np.zeros(vocab_size, np.int64)
    counts[totals["id"].to_numpy()] = totals["count"].to_numpy()
    return counts


def _train_shard(
    batches: Iterator[pa.RecordBatch],
    start: Broadcast,
    id_type: np.dtype,
    epochs: int,
    step_tokens: int,
    expected_tokens: float,
    learning_rate: float,
) -> tuple[np.ndarray, int]:
    """Train on one shard, streaming its batches with a linearly decaying learning rate."""
    network = copy.copy(start.value)
    network.parameters = network.parameters.copy()
    layers, tables = network.layers_and_tables()
    layer_optimiser = Adam(layers)
    rng = np.random.default_rng(0)
    table_optimisers = {name: RowRmsProp(table) for name, table in tables.items()}
    context = network.architecture.context
    tokens_seen = 0
    for batch in split_batches(batches, "ids", ENCODING_BYTES):
        ids, offsets = unpack_binary_array(batch["ids"], id_type)
        windows = ContextWindows.over(offsets, context, context)
        for _ in range(epochs):
            shuffled_indices = rng.permutation(len(windows.starts))
            for batch_indices in _iter_batches(shuffled_indices, context, step_tokens):
                inputs, targets, mask = windows.batch(ids, batch_indices, context)
                lr_scale = max(1 - tokens_seen / (epochs * expected_tokens), 0.05)
                layer_grads, table_grads = network.sparse_gradient(
                    inputs, targets, mask
                )
                layer_optimiser.step(layer_grads, learning_rate * lr_scale)
                for name, (rows, values) in table_grads.items():
                    table_optimisers[name].step(rows, values, learning_rate * lr_scale)
                tokens_seen += int(np.count_nonzero(mask))
    return network.parameters, tokens_seen


def _iter_batches(
    window_indices: np.ndarray, context: int, batch_tokens: int
) -> Iterator[np.ndarray]:
    batch_size = max(batch_tokens // context, 1)
    return (
        window_indices[start : start + batch_size]
        for start in range(0, len(window_indices), batch_size)
    )
