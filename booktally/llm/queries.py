"""Run each corpus operator with its default settings on a directory of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id,
text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.llm.decontamination import find_leaks
from booktally.llm.html_extraction import extract_main_text
from booktally.llm.line_dedup import MIN_DOCUMENTS, remove_repeated_runs
from booktally.llm.lm_scoring import (
    EncodedDocuments,
    score_documents,
    train_language_model,
)
from booktally.llm.neighbours import find_nearest_neighbours
from booktally.llm.packing import chunk_documents, pack_pieces
from booktally.llm.pii import detect_pii, train_pii_model
from booktally.llm.quality_rules import assess_quality
from booktally.llm.sharding import shard_documents
from booktally.llm.simhash import find_near_duplicate_groups
from booktally.llm.skew import salted_join
from booktally.llm.toxicity import score_toxicity, train_toxicity_model
from booktally.llm.unigram import compute_unigram_scores
from booktally.scaling.execution import materialize


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def build_packing_plan(documents: DataFrame) -> DataFrame:
    """Return each chunk's position in a packed sequence, with a checksum instead of token ids."""
    chunks = chunk_documents(documents)
    return pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def best_fit_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in 1,024-token training sequences."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark items and highest similarity."""
    documents = read_table(spark, data_dir, "documents")
    return find_leaks(documents, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").alias("n_items"),
        F.coalesce(F.array_max("leaks.similarity"), F.lit(0.0)).alias("similarity"),
        F.col("leaks.item_id").alias("item_ids"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines and boilerplate from each document's text."""
    documents = read_table(spark, data_dir, "documents")
    cleaned = remove_repeated_runs(documents, min_documents=MIN_DOCUMENTS)
    return cleaned.select("doc_id", "text", "removed_lines")


def approximate_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest embeddings by inner product for each ``vec_id`` divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under the attention and unigram models.

    One seventh of the documents are marked ``held_out`` and excluded from training both models.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        "text",
        _in_fold(2, 7).alias("held_out"),
        F.xxhash64("text").alias("text_hash"),
    )
    encoded = EncodedDocuments.of(documents)
    is_training = ~F.col("held_out")
    scored = score_documents(encoded, train_language_model(encoded.where(is_training)))
    lm_scores = scored.select("text_hash", "n_subwords", "score").dropDuplicates(
        ["text_hash"]
    )
    unigram_scores = materialize(
        compute_unigram_scores(documents, documents.where(is_training))
    )
    return salted_join(
        unigram_scores, lm_scores, ["text_hash"], spread_by=["doc_id"]
    ).select(
        *(
            "doc_id",
            "held_out",
            "n_tokens",
            "n_known",
            "train_tokens",
            "base_score",
            "score",
        ),
        "n_subwords",
    )


def html_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    return extract_main_text(read_table(spark, data_dir, "pages")).select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of near-equal byte size, co-locating related texts.

    ``law`` names the balanced metric. ``grown_shard`` is null because adding a shard requires
    recomputing the assignment.
    """
    documents = read_table(spark, data_dir, "documents").withColumn(
        "text_crc32", F.crc32(F.coalesce("text", F.lit("")).cast("binary"))
    )
    return shard_documents(documents, carry=["text_crc32"]).select(
        *("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and nearest labelled example.

    One fifth of the documents are marked ``held_out`` and their labels are excluded from training.
    """
    documents = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").where(~_in_fold(0, 5))
    nearest = F.get("evidence", 0)
    return score_toxicity(documents, train_toxicity_model(documents, labels)).select(
        "doc_id",
        _in_fold(0, 5).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        nearest["example_id"].alias("nearest_example"),
        nearest["similarity"].alias("nearest_similarity"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as comma-separated ``kind:start:end`` entries.

    The counts and ``base_sha256`` cover only the pattern-matched spans.
    """
    documents = read_table(spark, data_dir, "documents")
    pattern_spans = F.filter("spans", lambda span: span["by_pattern"])

    def count_spans(kind: str) -> Column:
        return F.size(F.filter(pattern_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return detect_pii(documents, train_pii_model(documents)).select(
        "doc_id",
        *(
            count_spans(kind).alias(f"n_{kind}")
            for kind in ("email", "ip", "card", "phone")
        ),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, ``kept`` flag and rejection reason, if any.

    ``kept`` is evaluated after removing low-quality lines. ``base_failed`` marks documents rejected
    on the metrics alone, regardless of line-level checks.
    """
    failed_metrics = F.col("rejection").isin("too_short", "repetitive")
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        failed_metrics.eqNullSafe(True).alias("base_failed"),
        "kept",
        "rejection",
        F.array_size("removed_lines").alias("n_removed_lines"),
        "removed_chars",
    )


def _in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string maps to ``fold``. Null ids are in no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)
