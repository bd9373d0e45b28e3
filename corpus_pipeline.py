"""Pipeline from raw documents to a sequence packing plan for training; part of ``booktally.llm``.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages but the last preserve their input columns. Null and empty texts, null and duplicate
IDs, and empty tables are handled as each operator defines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.llm.batches import unique_column_name
from booktally.llm.decontamination import drop_contaminated
from booktally.llm.line_dedup import MIN_DOCUMENTS, remove_repeated_runs
from booktally.llm.queries import build_packing_plan, read_table
from booktally.llm.simhash import drop_near_duplicates
from booktally.llm.toxicity import drop_toxic, train_toxicity_model
from booktally.scaling.execution import materialize


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not, using a model trained on ``labels``.

    Each row is scored independently on its full text. Null and empty texts are kept.
    """
    return drop_toxic(
        docs, train_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove repeated runs of lines and boilerplate, then drop documents left empty as a result.

    ``n_chars`` is recomputed for modified texts. Texts that were already null or empty are kept.
    """
    removed_count_col = unique_column_name(docs)
    cleaned_df = remove_repeated_runs(
        docs, min_documents=MIN_DOCUMENTS, count_as=removed_count_col
    )
    is_modified = F.col(removed_count_col) > 0
    if "n_chars" in docs.columns:
        text_length = F.length("text").cast(docs.schema["n_chars"].dataType)
        cleaned_df = cleaned_df.withColumn(
            "n_chars", F.when(is_modified, text_length).otherwise(F.col("n_chars"))
        )
    return cleaned_df.where(~is_modified | F.col("text").rlike(r"\S")).drop(
        removed_count_col
    )


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates.

    Null and empty texts form a single cluster. Duplicate rows are reduced to one copy.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Each row is checked independently on its full text. Null and empty texts are kept.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a sequence of 1,024 tokens.

    A null or empty text counts as one token, long texts are split into chunks, and each copy of a
    duplicate row is packed separately.
    """
    return build_packing_plan(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
