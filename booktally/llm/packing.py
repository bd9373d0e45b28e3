"""Pack documents into as few training sequences as possible, splitting only those that don't fit.

Spark tokenises the documents, splits them into pieces and counts the pieces by length. This
histogram has at most one row per length, so a single bin-packing search plans the whole corpus and
no space is wasted at partition boundaries. Spark then ranks the pieces within each length and joins
them to their positions in the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe
from booktally.llm.arrays import lengths_to_offsets, lengths_to_segment_ids
from booktally.llm.batches import share, split_batches, sanitize_text
from booktally.llm.bin_completion import Packing, count_bins, solve_bin_packing
from booktally.llm.subwords import ENCODING_BYTES, SubwordEncoder, pack_binary_array
from booktally.scaling.execution import materialize
from booktally.scaling.ranking import with_distributed_row_number

SEQUENCE_LENGTH = 1024
END_ID = 2
_PLAN_SCHEMA = "length long, first_rank long, pieces long, each long, first_sequence long, first_offset long"


def chunk_documents(
    documents: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    *,
    end_id: int = END_ID,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split the ids into pieces that fit a sequence.

    Only documents longer than ``sequence_length`` are split, and every piece except the first is
    full length. Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document),
    ``length`` and ``token_ids`` (little-endian uint32). Null or empty text yields one piece with
    just the end id. Rows with null or duplicate ids are included. Other columns are ignored.
    """
    broadcast_encoder = share(documents.sparkSession, SubwordEncoder(tokenizer_path))

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text", ENCODING_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"], end_id)
            doc_lengths = np.diff(offsets)
            piece_counts = -(-doc_lengths // sequence_length)
            doc_indices = lengths_to_segment_ids(piece_counts)
            piece_indices = (
                np.arange(len(doc_indices))
                - lengths_to_offsets(piece_counts)[doc_indices]
            )
            ends = (
                doc_lengths[doc_indices]
                - (piece_counts[doc_indices] - 1 - piece_indices) * sequence_length
            )
            lengths = ends.clip(max=sequence_length)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": ends - lengths,
                    "length": lengths,
                    "token_ids": pack_binary_array(
                        ids, lengths_to_offsets(lengths)
                    ).cast(pa.binary()),
                }
            )

    return documents.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    ).mapInArrow(
        chunk_partition,
        "doc_id long, piece int, start long, length long, token_ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    sequence_length: int = SEQUENCE_LENGTH,
    *,
    search_steps: int | None = 200_000,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` needs ``doc_id``, ``piece`` and ``length``. All columns are preserved, so drop the
    token ids first to plan without shuffling them. ``search_steps`` limits the search for a packing
    better than best fit; every piece is packed regardless. If None, the search is exact and may
    take exponential time. ``optimality_gap`` is an upper bound on the number of sequences a better
    packing could save, and is 0 if the search completed.

    Pieces of equal length are assigned in ``doc_id`` and ``piece`` order, and each duplicate row
    gets its own position. Empty input returns an empty DataFrame. Raises ``ValueError`` if a length
    is null or outside the range 1 to ``sequence_length``.
    """
    materialized_df = materialize(
        pieces.select("length", "doc_id", "piece", F.struct("*").alias("row"))
    )
    valid_length = F.when(F.col("length").between(1, sequence_length), F.col("length"))
    counts = dict(materialized_df.groupBy(valid_length).count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} pieces don't have a length of 1 to {sequence_length}."
        )
    packing, lower_bound = solve_bin_packing(counts, sequence_length, search_steps)
    plan = create_local_dataframe(
        pieces.sparkSession, _generate_plan_rows(packing), _PLAN_SCHEMA
    )

    relative_rank = F.col("rank") - F.col("first_rank")
    passthrough_cols = pieces.drop("sequence_id", "offset", "optimality_gap").columns
    return (
        with_distributed_row_number(
            materialized_df, ["length"], ["doc_id", "piece"], "rank"
        )
        .join(F.broadcast(plan), "length")
        .where((relative_rank >= 0) & (relative_rank < F.col("pieces")))
        .select(
            *(F.col("row")[name].alias(name) for name in passthrough_cols),
            F.expr("first_sequence + (rank - first_rank) div each").alias(
                "sequence_id"
            ),
            (
                F.col("first_offset") + relative_rank % F.col("each") * F.col("length")
            ).alias("offset"),
            F.lit(count_bins(packing) - lower_bound)
            .cast("long")
            .alias("optimality_gap"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with ``token_ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def _generate_plan_rows(packing: Packing) -> Iterator[tuple]:
    """Yield the rank range and starting position for each bin pattern and piece length."""
    assigned_counts: Counter[int] = Counter()
    first_sequence = 0
    for pattern, num_bins in packing:
        offset = 0
        for length, pieces_per_bin in pattern:
            yield length, assigned_counts[
                length
            ] + 1, pieces_per_bin * num_bins, pieces_per_bin, first_sequence, offset
            assigned_counts[length] += pieces_per_bin * num_bins
            offset += pieces_per_bin * length
        first_sequence += num_bins
