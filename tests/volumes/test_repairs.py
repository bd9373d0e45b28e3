"""Tests that cleaning position history shuffles only the rows that may need repair."""

from __future__ import annotations

from pyspark.sql import functions as F

from booktally.operators import repairs
from tests.comparing import rows
from tests.volumes.shuffles import count_shuffled_rows


def test_only_candidate_outlier_marks_are_shuffled(history):
    is_outlier = F.expr(
        "simulation = 'house' AND rsymbol = 'S3' AND trade_date = '2024-01-05'"
    )
    positions_df = history.positions.withColumn(
        "mark", F.when(is_outlier, 1000.0).otherwise(10.0)
    )
    clean_symbol_df = repairs.with_clean_symbol(
        repairs.with_status(positions_df), history.industry
    )
    repaired_df = repairs.with_clean_mark(clean_symbol_df)
    assert count_shuffled_rows(repaired_df) < 10
    assert sorted(rows(repaired_df.groupBy("mark", "clean_mark").count())) == [
        (10.0, 10.0, 7199),
        (1000.0, 10.0, 1),
    ]


def test_outlier_marks_are_detected_per_day_across_large_price_moves(spark):
    marks = [
        (1, 1.0),
        (1, 1.0),
        (1, 500.0),
        (2, 500.0),
        (3, 500.0),
        (3, 500.0),
        (3, 1.0),
        (4, 0.0),
    ]
    positions_df = spark.createDataFrame(marks, "day int, mark double").selectExpr(
        "'a' AS simulation",
        "'S' AS clean_symbol",
        "make_date(2024, 1, day) AS trade_date",
        "*",
    )
    assert sorted(rows(repairs.with_clean_mark(positions_df), "day", "clean_mark")) == [
        *[(1, 1.0)] * 3,
        (2, 500.0),
        *[(3, 500.0)] * 3,
        (4, 500.0),
    ]
