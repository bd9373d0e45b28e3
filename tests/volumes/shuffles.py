"""Helpers for measuring the number of rows a query plan shuffles."""

from __future__ import annotations

from pyspark.sql import DataFrame


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total shuffle records written. AQE must be disabled."""

    def sum_shuffle_records(node) -> int:
        children = node.children()
        is_shuffle = node.nodeName() == "Exchange"
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    query_execution = df._jdf.queryExecution()
    query_execution.toRdd().count()
    return sum_shuffle_records(query_execution.executedPlan())
