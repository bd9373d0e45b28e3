"""Test the operators against a small example dataset with hand-calculated results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe
from booktally.functions.statistics import correlation_strength, deviation
from booktally.operators import attribution, comparison, leaders, timeseries
from booktally.operators.taxonomy import DEFAULT_TAXONOMY, MAX_LABELS, Taxonomy
from booktally.queries import attribution as attribution_queries
from booktally.queries import comparison as comparison_queries
from booktally.queries import holdings as holdings_queries
from booktally.scope import WHOLE_HISTORY
from tests.comparing import assert_same_rows, rows
from tests.datasets import day

BASE_FILTER = "simulation = 'base'"
BASE_SECTORS_FILTER = f"{BASE_FILTER} AND group_level = 'sector'"
TECH_SECTOR = "Information Technology"


@pytest.fixture(scope="module")
def standings(example_inputs):
    totals_df = attribution.daily_totals(
        example_inputs.positions, example_inputs.industry
    )
    return comparison.standings(
        example_inputs.comparisons, WHOLE_HISTORY.split(totals_df)
    )


def test_unmapped_pnl_is_included_in_combined_but_not_attributed_pnl(spark, example):
    monthly_df = holdings_queries.pnl_reconciliation(spark, example).where(BASE_FILTER)
    assert_same_rows(
        rows(monthly_df, "year_month", "combined_pnl", "attributed_pnl"),
        [("2023-12", -20, -20), ("2024-01", 45, 40)],
    )


def test_rolling_sums_are_row_based_and_offsetting_positions_have_zero_return(
    example_inputs,
):
    daily_df = attribution.group_days(example_inputs.positions, example_inputs.mapping)
    energy_df = attribution.with_running_pnl(daily_df, [2, 7]).where(
        f"{BASE_FILTER} AND group_label = 'Energy'"
    )
    assert_same_rows(
        rows(
            energy_df,
            "trade_date",
            "symbol_count",
            "pnl_pct",
            "rolling_2d_pnl",
            "rolling_7d_pnl",
        ),
        [
            (day("2023-12-28"), 2, 0, -20, -20),
            (day("2023-12-29"), 1, -25, -40, -40),
            (day("2024-01-02"), 1, 60 / 140 * 100, 40, 20),
            (day("2024-01-16"), 1, -30 / 110 * 100, 30, -10),
        ],
    )


def test_group_sharpe_is_annualised_and_zero_without_variance(spark, example):
    summary_df = attribution_queries.group_summary(spark, example).where(
        BASE_SECTORS_FILTER
    )
    assert_same_rows(
        rows(summary_df, "group_label", "total_pnl", "pnl_std", "sharpe_ratio"),
        [
            ("Energy", -10, 41.932485, -0.946433),
            (TECH_SECTOR, 30, 0, 0),
            ("Other", 0, None, 0),
        ],
        tolerance=1e-6,
    )


def test_simulation_sharpe_is_not_annualised(standings):
    columns = ["simulation", "volatility", "sharpe_ratio", "max_drawdown", "win_rate"]
    assert_same_rows(
        rows(standings, *columns),
        [
            ("base", 44.347116, 0.112747, -30, 25),
            ("alt", 25.166115, 0.529813, -10, 66.666667),
        ],
        tolerance=1e-6,
    )


def test_weeks_end_on_sunday_and_empty_weeks_are_zero_filled(spark, example):
    grid_df = attribution_queries.weekly_pnl_grid(spark, example).where(
        BASE_SECTORS_FILTER
    )
    cells = rows(grid_df.orderBy("week_end"), "group_label", "week_end", "total_pnl")
    assert len(cells) == 12
    assert [(str(week), pnl) for label, week, pnl in cells if label == "Energy"] == [
        ("2023-12-31", -40),
        ("2024-01-07", 60),
        ("2024-01-14", 0),
        ("2024-01-21", -30),
    ]


def test_unmapped_exposure_is_included_in_total_exposure(spark, example):
    concentration_df = attribution_queries.exposure_concentration(spark, example).where(
        BASE_SECTORS_FILTER
    )
    assert_same_rows(
        rows(concentration_df, "group_label", "gross_exposure", "exposure_pct"),
        [("Energy", 110, 55), ("Other", 40, 20)],
    )


def test_group_highlights_identify_best_steadiest_and_most_volatile_groups(
    spark, example
):
    highlights_df = attribution_queries.group_highlights(spark, example).where(
        BASE_SECTORS_FILTER
    )
    columns = ["best_group", "best_share_pct", "steadiest_group", "most_volatile_group"]
    assert rows(highlights_df, *columns) == [(TECH_SECTOR, 120, TECH_SECTOR, "Energy")]


def test_pivot_leaves_missing_cells_null(example_inputs):
    daily_df = attribution.group_pnl(
        example_inputs.positions, example_inputs.mapping
    ).where(BASE_FILTER)
    pivoted_df = timeseries.pivot_pnl_to_columns(
        daily_df, "sector", DEFAULT_TAXONOMY.groups("sector")
    )
    assert rows(pivoted_df.orderBy("trade_date"), "Energy", TECH_SECTOR, "Other") == [
        (-20, 10, None),
        (-20, 10, None),
        (60, 10, None),
        (-30, None, 0),
    ]


def test_simulation_correlation_uses_common_dates(spark, example):
    pairs_df = comparison_queries.simulation_correlation(spark, example)
    assert_same_rows(
        rows(pairs_df, "pair_label", "common_days", "correlation", "strength"),
        [("base_vs_alt", 3, 0.976221, "Strong positive")],
        tolerance=1e-6,
    )


def test_missing_group_counts_as_zero_and_zero_spread_is_dropped(spark, example):
    spreads_df = comparison_queries.group_pnl_spread(spark, example).where(
        "group_level = 'sector'"
    )
    assert dict(rows(spreads_df, "group_label", "largest_difference")) == {
        "Energy": 50,
        TECH_SECTOR: 30,
    }


def test_low_volatility_and_shallow_drawdown_rank_best(standings):
    leaders_df = leaders.risk_leaders(standings).where(
        "metric IN ('volatility', 'max_drawdown')"
    )
    assert_same_rows(
        rows(
            leaders_df, "metric", "best_simulation", "max_simulation", "min_simulation"
        ),
        [("volatility", "alt", "base", "alt"), ("max_drawdown", "alt", "alt", "base")],
    )


def test_composite_score_applies_weights(standings):
    boosted_pnl = F.when(F.expr(BASE_FILTER), 100.0).otherwise(F.col("total_pnl"))
    standings = standings.withColumn("total_pnl", boosted_pnl)

    def get_recommended(weights):
        scores_df = leaders.composite_scores(standings, weights).where("recommended")
        return rows(scores_df, "simulation", "composite_score")

    assert get_recommended(None) == [("alt", 80)]
    assert get_recommended({"pnl": 3, "sharpe": 1}) == [("base", 75)]
    with pytest.raises(ValueError, match="Weights"):
        get_recommended({"luck": 1})


def test_correlation_on_threshold_falls_in_lower_bucket(spark):
    expected_labels = {
        0.7000001: "Strong positive",
        0.7 + 1e-13: "Moderate positive",
        0.3: "Weak",
        -0.3: "Moderate negative",
        -0.7: "Strong negative",
        None: None,
    }
    correlations_df = create_local_dataframe(spark, zip(expected_labels), "r double")
    assert (
        dict(rows(correlations_df.select("r", correlation_strength("r"))))
        == expected_labels
    )


def test_stddev_of_equal_values_is_exactly_zero_across_partitions(spark):
    pnl_df = spark.range(0, 1000, 1, 7).select(
        (F.col("id") % 50 * 0.1 + 0.7).alias("pnl")
    )
    stddev_df = pnl_df.groupBy("pnl").agg(deviation("pnl").alias("deviation"))
    assert set(rows(stddev_df, "deviation")) == {(0.0,)}


def test_oversized_label_table_is_rejected(spark):
    labels_df = spark.range(MAX_LABELS + 1).selectExpr(
        "string(id) AS code", "'sector' AS group_level", "'x' AS group_label"
    )
    with pytest.raises(ValueError, match="at most"):
        Taxonomy.from_table(labels_df)
