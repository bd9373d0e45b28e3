"""Step 5: generate insights and documents from stored comparison tables."""

from __future__ import annotations

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from booktally.reports.comparison_document import render_comparison_documents
from booktally.reports.comparison_facts import (
    ComparisonInsights,
    ComparisonResults,
    compute_comparison_insights,
)
from booktally.reports.layout import PIECE_ORDER
from booktally.scaling.execution import run_concurrently, materialize_all
from booktally.scope import Periods
from booktally.storage.comparisons import COMPARISON_SCHEMAS, ComparisonStore
from booktally.storage.documents import Documents
from booktally.storage.folders import PeriodTable

log = logging.getLogger(__name__)


class InsightsRun(NamedTuple):
    """The insights that were written, and the names of any missing comparison tables."""

    insights: ComparisonInsights
    missing_tables: list[str]


def report_comparisons(
    spark: SparkSession,
    comparison_results: str,
    output: str,
    periods: Periods | None = None,
    documents: bool = True,
    pairs_per_file: int | None = None,
) -> InsightsRun:
    """Write insights (CSV with headers) and documents for the given periods, or all stored ones.

    A missing comparison table is reported, and the insights that don't need it are still written.
    If ``pairs_per_file`` is set, longer pairwise tables are paginated into numbered files.
    """
    store = ComparisonStore(spark, comparison_results)
    missing_tables = store.missing()
    if len(missing_tables) == len(COMPARISON_SCHEMAS):
        raise FileNotFoundError(
            f"No comparison results are stored under {comparison_results}."
        )
    for name in missing_tables:
        log.warning(
            "Going on without the missing comparison table %s.", store.table(name).path
        )
    results = store.load(periods)
    insights = compute_comparison_insights(results)
    if documents:
        insights = ComparisonInsights(*materialize_all(*insights))

    def write_table(name: str, df: DataFrame) -> None:
        schema = df.drop("period").schema.toDDL()
        PeriodTable(spark, f"{output}/{name}", schema).replace(df, periods)

    tables = {**insights._asdict(), "top_divergences": insights.top_divergences}
    writes = [partial(write_table, name, df) for name, df in tables.items()]
    if documents:
        document_args = f"{output}/documents", periods, pairs_per_file
        writes.append(
            partial(write_comparison_documents, results, insights, *document_args)
        )
    run_concurrently(spark, *writes)
    return InsightsRun(insights, missing_tables)


def write_comparison_documents(
    results: ComparisonResults,
    insights: ComparisonInsights,
    output: str,
    periods: Periods | None = None,
    pairs_per_file: int | None = None,
) -> Documents:
    """Overwrite the reports for the given periods in ``<output>/period=../comparison_id=..``."""
    partition_schema = "period string, comparison_id bigint"
    documents = Documents(results.standings.sparkSession, output, partition_schema)
    stale_partitions = (
        None
        if periods is None
        else documents.stored().where(periods.covers(F.col("period")))
    )
    documents.replace(
        render_comparison_documents(results, insights, pairs_per_file),
        PIECE_ORDER,
        stale_partitions,
    )
    return documents
