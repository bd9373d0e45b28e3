"""Tests that summarizing the exported series scans each table only once."""

from __future__ import annotations

from booktally.plans.charts import describe_series
from tests.comparing import rows


def test_both_daily_charts_share_a_single_scan(spark):
    def make_series_df(*columns: str):
        group_columns = (
            "'a' AS simulation",
            "'sector' AS group_level",
            "'Energy' AS group_label",
        )
        return spark.range(1, 4).selectExpr(*group_columns, *columns)

    summary_df = describe_series(
        {
            "group_series": make_series_df(
                "-1d * id AS cumulative_pnl", "10d * id AS abs_net_exposure"
            ),
            "weekly_pnl": make_series_df("2d * id AS total_pnl"),
            "group_correlation": make_series_df(
                "'a' AS group_a", "'a' AS group_b", "1d AS correlation"
            ),
        }
    )
    assert summary_df._jdf.queryExecution().analyzed().collectLeaves().size() == 3
    assert sorted(rows(summary_df, "chart", "points", "min_value", "max_value")) == [
        ("correlation", 0, None, None),
        ("cumulative_pnl", 3, -3.0, -1.0),
        ("exposure", 3, 10.0, 30.0),
        ("weekly_pnl", 3, 2.0, 6.0),
    ]
