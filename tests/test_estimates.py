"""Tests for sketches and models against brute-force results, within their error tolerances."""

from __future__ import annotations

import datetime as dt
import itertools
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from booktally import schemas
from booktally.frames import create_local_dataframe
from booktally.models import (
    blend,
    bootstrap,
    families,
    forecast,
    links,
    regimes,
    styles,
)
from booktally.models.sector_inference import infer_sectors
from booktally.models.similar_books import find_similar_books
from booktally.operators import sketches
from booktally.operators.alignment import Alignment
from booktally.operators.mapping import IndustryMapping
from booktally.queries import estimates
from booktally.scope import WHOLE_HISTORY
from booktally.sources.inputs import Inputs, create_comparisons_table
from tests.comparing import assert_same_rows, rows, select
from tests.datasets import day, make_position


def matrix_to_daily_totals(spark, matrix: pd.DataFrame):
    """Unpivot a date-by-simulation matrix into daily totals, dropping missing values."""
    records = (
        (name, date, pnl) for (date, name), pnl in matrix.stack().dropna().items()
    )
    return create_local_dataframe(
        spark, records, "simulation string, trade_date date, total_pnl double"
    )


def pivot_daily_pnl(long_pdf: pd.DataFrame, columns: str) -> pd.DataFrame:
    return long_pdf.pivot(index="trade_date", columns=columns, values="total_pnl")


@pytest.fixture(scope="module")
def pnl() -> pd.DataFrame:
    """Synthetic daily P&L for the correlation and model tests.

    Includes a chain of correlated series, a dense cluster with duplicates, independent series
    and edge cases.
    """
    noise = np.random.default_rng(5).standard_normal
    num_days, series = 120, {}
    chain_series = noise(num_days)
    common_factor = noise(num_days)
    for n in range(14):
        chain_series = 0.86 * chain_series + 0.5 * noise(num_days)
        series |= {
            f"chain {n}": chain_series,
            f"family {n}": common_factor + 0.55 * noise(num_days),
        }
        series |= {f"loner {n}": noise(num_days) * (n + 1)}
    series |= {f"copy {n}": common_factor for n in range(4)}
    series |= {"mirror": -common_factor, "constant": np.full(num_days, 0.1)}
    series |= {"one day": [3.0] + [np.nan] * (num_days - 1)}
    series |= {"gaps": np.where(common_factor > 2, np.nan, common_factor)}
    return pd.DataFrame(
        series, [day("2023-11-01") + dt.timedelta(n) for n in range(num_days)]
    )


@pytest.fixture(scope="module")
def neighbours(pnl) -> dict[str, set[str]]:
    adjacency = pnl.drop(columns="constant").fillna(0).corr() > 0.7
    return {"constant": set()} | {
        a: set(adjacency.index[adjacency[a]]) - {a} for a in adjacency
    }


class TestSketches:
    def test_distinct_counts(self, spark, awkward):
        exact = select(
            awkward,
            """SELECT sector, period_label, count(*) AS n, count(DISTINCT rsymbol) AS symbols,
                count(DISTINCT (simulation, rsymbol)) AS holdings
            FROM (SELECT *, unnest([strftime(trade_date, '%Y-%m'), year(trade_date)::TEXT, 'all'])
                AS period_label FROM matched) GROUP BY ALL""",
        )
        result = (
            estimates.approx_distinct_symbols(spark, awkward)
            .toPandas()
            .merge(exact, "outer")
        )
        assert (result.position_rows == result.n).all()
        for name in ("symbols", "holdings"):
            tolerance = np.maximum(0.05 * result[name], 2)
            assert (abs(result[f"approx_{name}"] - result[name]) <= tolerance).all()

    def test_quantiles(self, spark, awkward):
        values = select(
            awkward,
            """SELECT group_level, group_label, year(trade_date) AS trade_year,
                list(pl ORDER BY pl) AS pl
            FROM grouped WHERE pl IS NOT NULL GROUP BY ALL""",
        )
        result = (
            estimates.approx_pnl_quantiles(spark, awkward)
            .toPandas()
            .merge(values, "outer")
        )
        for group in result.itertuples():
            assert group.value_count == len(group.pl)
            for name, quantile in sketches.QUANTILES.items():
                ranks = np.flatnonzero(group.pl == getattr(group, name)) + 1
                assert (
                    abs(ranks - quantile * len(group.pl)).min()
                    <= 0.001 * len(group.pl) + 1
                )

    def test_finds_frequent_symbols_when_cardinality_exceeds_sketch_capacity(
        self, spark
    ):
        num_rows = 400_000
        symbol_expr = "string(if(id % 4 = 0, floor(sqrt(id)), -id)) AS rsymbol"
        positions_df = spark.range(0, num_rows, 1, 4).selectExpr(
            symbol_expr, "DATE '2024-01-02' AS trade_date"
        )
        positions_df = positions_df.union(
            positions_df.limit(40_000).withColumn("rsymbol", F.lit("hot"))
        )
        exact = dict(rows(positions_df.groupBy("rsymbol").count().where("count > 1")))
        min_share, total_rows = 0.0005, num_rows + 40_000
        result = rows(
            sketches.estimate_most_held_symbols(positions_df, min_share),
            "rsymbol",
            "approx_rows",
        )
        frequent_symbols = {
            symbol for symbol, count in exact.items() if count >= min_share * total_rows
        }
        assert len(frequent_symbols) > 100 and frequent_symbols <= dict(result).keys()
        assert all(
            0 <= count - exact[symbol] <= min_share * total_rows / 4
            for symbol, count in result
        )


class TestLinks:
    def test_correlated_pairs_have_exact_values_and_high_recall(
        self, spark, pnl, neighbours
    ):
        result = rows(
            links.find_correlated_pairs(
                matrix_to_daily_totals(spark, pnl), block_size=6
            )
        )
        expected_pairs = {
            (a, b) for a, others in neighbours.items() for b in others if a < b
        }
        actual_pairs = {(a, b) for a, b, _ in result}
        assert (
            len(actual_pairs) == len(result) >= 0.95 * len(expected_pairs)
            and actual_pairs <= expected_pairs
        )
        correlations = pnl.fillna(0).corr()
        assert all(math.isclose(value, correlations[a][b]) for a, b, value in result)

    def test_clusters_match_connected_components_across_tiles(
        self, spark, pnl, neighbours
    ):
        def find_component(name: str) -> set[str]:
            visited = {name}
            for _ in neighbours:
                visited = visited.union(*(neighbours[node] for node in visited))
            return visited

        expected = [
            (a, min(find_component(a)), len(find_component(a)), len(neighbours[a]))
            for a in pnl
        ]
        assert len(find_component("chain 0")) == 14 > 2 * len(neighbours["chain 0"])
        assert_same_rows(
            rows(families.clusters(matrix_to_daily_totals(spark, pnl), block_size=6)),
            expected,
        )

    @pytest.mark.parametrize("block_size", [4, links.BLOCK_SIZE])
    def test_shortlist_matches_greedy_selection(
        self, spark, pnl, neighbours, block_size
    ):
        sharpe_ratios = (
            (pnl.mean() / pnl.std()).round(6).mask(pnl.columns == "constant", 0)
        )
        selected, expected = [], []
        for name in (
            sharpe_ratios.sort_index().sort_values(ascending=False, kind="stable").index
        ):
            displaced_by = next(
                (other for other in selected if other in neighbours[name]), None
            )
            expected.append((name, displaced_by is None, displaced_by))
            if displaced_by is None:
                selected.append(name)
        result_df = families.diversified_shortlist(
            matrix_to_daily_totals(spark, pnl), block_size=block_size
        )
        assert_same_rows(
            rows(result_df, "simulation", "shortlisted", "displaced_by"), expected
        )

    def test_similar_books_have_exact_jaccard_and_include_all_identical_pairs(
        self, spark
    ):
        books = {f"window {n}": set(range(n, n + 30)) for n in range(40)}
        books |= {f"copy {n}": set(range(5, 35)) for n in range(20)}
        books |= {
            "half": set(range(100, 110)),
            "whole": set(range(100, 120)),
            "alone": {999},
        }
        holdings = [
            (name, str(symbol)) for name, symbols in books.items() for symbol in symbols
        ]
        edge_case_rows = [
            *holdings[:9],
            ("empty", None),
            ("empty too", None),
            ("alone", None),
        ]
        positions_df = create_local_dataframe(
            spark, holdings + edge_case_rows, "simulation string, rsymbol string"
        )
        result = rows(find_similar_books(positions_df))
        overlaps = (
            (
                a,
                b,
                len(books[a] & books[b]),
                len(books[a] & books[b]) / len(books[a] | books[b]),
            )
            for a, b in itertools.combinations(sorted(books), 2)
        )
        similar_pairs = {pair for pair in overlaps if pair[3] >= 0.5}
        assert len(set(result)) == len(result) >= 0.95 * len(similar_pairs)
        assert (
            {pair for pair in similar_pairs if pair[3] == 1}
            <= set(result)
            <= similar_pairs
        )


@pytest.mark.parametrize("members_per_task", [16, blend.MEMBERS_PER_TASK])
def test_blend_weights_minimise_variance(spark, pnl, members_per_task):
    member_lists = [
        list(pnl.columns.drop("one day")),
        ["copy 0", "mirror", "constant"],
        ["loner 3", "constant"],
        ["loner 3", "one day"],
    ]
    totals_df = WHOLE_HISTORY.split(matrix_to_daily_totals(spark, pnl))
    alignment = Alignment.of(create_comparisons_table(spark, *member_lists), totals_df)
    result = blend.compute_minimum_variance_blend(
        alignment, members_per_task
    ).toPandas()
    assert set(result.comparison_id) == {1, 2, 3} and (result.blend_weight == 0).any()
    for comparison_id, members in result.groupby("comparison_id"):
        assert set(members.simulation) == set(member_lists[comparison_id - 1]) - {
            "constant"
        }
        covariance = (
            pnl[member_lists[comparison_id - 1]]
            .dropna()[members.simulation]
            .cov()
            .to_numpy()
        )
        covariance = covariance + 0.1 * np.diag(covariance.diagonal())
        weights = members.blend_weight.to_numpy()
        variance = weights @ covariance @ weights
        assert weights.min() >= 0 and math.isclose(weights.sum(), 1)
        assert (covariance @ weights >= variance * (1 - 1e-7)).all()
        assert np.allclose(members.blend_risk, math.sqrt(variance), rtol=1e-9, atol=0)


def test_bootstrap_bounds_approximate_true_percentiles_in_any_row_order(spark, pnl):
    totals_df = matrix_to_daily_totals(spark, pnl)
    result = rows(bootstrap.bootstrap_sharpe_intervals(totals_df))
    assert {row[0] for row in result} == set(pnl) - {"one day"}
    assert ("constant", len(pnl), 0, 0, 0) in result
    for name, num_days, _, low, high in (row for row in result if row[0] != "constant"):
        resamples = np.random.default_rng(0).choice(
            pnl[name].dropna(), (10_000, num_days)
        )
        sharpe_ratios = resamples.mean(1) / resamples.std(1, ddof=1)
        assert (
            0.02 <= (sharpe_ratios < low).mean() <= 0.08
            and 0.92 <= (sharpe_ratios < high).mean() <= 0.98
        )
    shuffled_df = totals_df.repartition(5, "total_pnl").sortWithinPartitions(
        F.desc("trade_date")
    )
    assert_same_rows(rows(bootstrap.bootstrap_sharpe_intervals(shuffled_df)), result)


class TestFactors:
    def test_principal_factor_is_top_eigenvector(self, spark, awkward):
        result = (
            estimates.sector_principal_factor(spark, awkward)
            .toPandas()
            .set_index("sector")
        )
        daily_pnl = select(awkward, "FROM group_days WHERE group_level = 'sector'")
        for name, group in daily_pnl.groupby("simulation"):
            series = pivot_daily_pnl(group, "group_label").fillna(0)
            factor = result[result.simulation == name]
            if (series.nunique() == 1).all():
                assert factor.empty
                continue
            covariance = series.cov().to_numpy()
            loading = factor.loading[series.columns].to_numpy()
            top_eigenvalue = np.linalg.svd(covariance, compute_uv=False)[0]
            assert np.allclose(factor.factor_variance, top_eigenvalue)
            assert np.allclose(
                factor.explained_share, top_eigenvalue / covariance.trace()
            )
            assert np.allclose(covariance @ loading / top_eigenvalue, loading)
            assert (
                math.isclose(loading @ loading, 1)
                and loading.max() == abs(loading).max()
            )

    def test_betas_match_ridge_regression(self, spark, awkward):
        returns = select(
            awkward,
            """SELECT trade_date, sector, avg(least(greatest(100 * (mark / cmark - 1), -20), 20))
                FILTER (cmark > 0 AND mark IS NOT NULL) AS total_pnl
            FROM matched GROUP BY ALL""",
        )
        factors = pivot_daily_pnl(returns, "sector").fillna(0).assign(alpha=1)
        penalty = np.eye(factors.shape[1])[:-1]
        expected = []
        for name, group in select(awkward, "FROM day_totals").groupby("simulation"):
            if len(group) >= 30:
                design = np.vstack([factors.loc[group.trade_date], penalty])
                *betas, alpha = np.linalg.lstsq(
                    design, [*group.total_pnl, *[0] * len(penalty)]
                )[0]
                expected += [
                    (name, sector, beta, alpha) for sector, beta in zip(factors, betas)
                ]
        assert_same_rows(
            rows(estimates.sector_factor_betas(spark, awkward)), expected, 1e-7
        )


class TestStyles:
    def test_assigns_each_profile_to_nearest_centroid(self, spark, awkward):
        gross_exposure = select(
            awkward,
            "SELECT simulation, sector, sum(abs(exposure)) AS gross FROM matched GROUP BY ALL",
        )
        shares = gross_exposure.pivot(
            index="simulation", columns="sector", values="gross"
        ).fillna(0)
        shares = shares.div(shares.sum(axis=1), axis=0).dropna()
        result = estimates.simulation_style_clusters(spark, awkward).toPandas()
        result = result.set_index("simulation").sort_index()
        centroids = shares.groupby(result.style_id).mean()
        distances = ((shares.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(2)
        assert list(result.index) == list(shares.index) and list(
            centroids.index
        ) == list(range(6))
        assert (result.top_sector == shares.idxmax(axis=1)).all()
        assert np.allclose(
            result.sq_distance, distances[range(len(result)), result.style_id]
        )
        assert (result.sq_distance <= distances.min(1) + 0.01).all()

    def test_inertia_is_at_most_twice_the_best_kmeans_restart(self, spark, samples):
        input_dir = str(samples / "sf0.1")
        gross_exposure = select(
            input_dir,
            "SELECT simulation, sector, sum(abs(exposure)) AS gross FROM matched GROUP BY ALL",
        )
        shares = gross_exposure.pivot(
            index="simulation", columns="sector", values="gross"
        ).fillna(0)
        shares = shares.div(shares.sum(axis=1), axis=0).dropna().to_numpy()

        def compute_inertia(seed: int) -> float:
            centroids = np.random.default_rng(seed).choice(shares, 6, replace=False)
            for _ in range(30):
                distances = ((shares[:, None] - centroids) ** 2).sum(2)
                assignments = distances.argmin(1)
                centroids = np.array(
                    [shares[assignments == style].mean(0) for style in set(assignments)]
                )
            return distances.min(1).sum()

        result = estimates.simulation_style_clusters(spark, input_dir).toPandas()
        assert len(result) >= 100 and result.sq_distance.sum() <= 2 * min(
            map(compute_inertia, range(100))
        )

    def test_cluster_count_is_capped_by_distinct_profiles(self, spark, example_inputs):
        symbols = ["AAA.N"] * 40 + ["CCC.O", "DDD.N"]
        positions = [
            make_position(f"book {n}", "2024-01-02", symbol)
            for n, symbol in enumerate(symbols)
        ]
        positions_df = create_local_dataframe(spark, positions, schemas.POSITIONS)
        result_df = styles.cluster_styles(positions_df, example_inputs.mapping)
        assert set(rows(result_df, "style_id", "sq_distance")) == {
            (0, 0),
            (1, 0),
            (2, 0),
        }


class TestRegimes:
    @pytest.mark.parametrize("seed", range(20))
    def test_kmeans_1d_finds_optimal_splits(self, seed):
        values = np.sort(np.random.default_rng(seed).integers(0, 1 + seed, 14)).astype(
            float
        )

        def compute_inertia(clusters) -> float:
            return sum(cluster.var() * len(cluster) for cluster in clusters)

        ranges = regimes.fit_kmeans_1d(list(values), 3)
        clusters = [values[(low <= values) & (values <= high)] for low, high in ranges]
        splits = itertools.combinations(range(1, len(values)), 2)
        assert len(ranges) == min(3, len(set(values))) and sum(
            map(len, clusters)
        ) == len(values)
        assert compute_inertia(clusters) == pytest.approx(
            min(compute_inertia(np.split(values, split)) for split in splits)
        )

    def test_assigns_dates_to_regimes_by_turbulence(self, spark, awkward):
        result = estimates.market_regimes(spark, awkward).toPandas()
        daily_pnl = select(
            awkward,
            """SELECT simulation, trade_date, turbulence, coalesce(sum(pl), 0) AS pnl FROM clean
            JOIN (SELECT trade_date,
                ln(nullif(sum(abs(pl)), 0) / nullif(sum(abs(mark * quantity)), 0)) AS turbulence
                FROM clean GROUP BY ALL) USING (trade_date)
            WHERE turbulence IS NOT NULL GROUP BY ALL""",
        )
        upper_bounds = np.unique(result.turbulence_high)
        regime = np.searchsorted(upper_bounds + 1e-9, daily_pnl.turbulence)
        expected = (
            daily_pnl.groupby(["simulation", regime])
            .pnl.agg(["count", "sum"])
            .reset_index()
        )
        assert len(upper_bounds) == 3
        assert_same_rows(
            result[["simulation", "regime", "trading_days", "total_pnl"]]
            .to_numpy()
            .tolist(),
            expected.to_numpy().tolist(),
        )


class TestForecast:
    def test_beats_naive_baseline_out_of_sample(self, spark, samples):
        result = estimates.volatility_forecast(
            spark, str(samples / "sf0.01")
        ).toPandas()
        mae, naive_mae = (
            abs(result.actual_size - result[name]).mean()
            for name in ("forecast_size", "naive_size")
        )
        assert len(result) >= 2000 and (result.forecast_size >= 0).all()
        assert mae <= 0.98 * naive_mae

    def test_has_no_lookahead_bias(self, spark, pnl):
        test_start = day("2024-01-01")
        shock_date = day("2024-01-20")
        shocked_pnl = pnl.mul(np.where(pnl.index >= shock_date, 50, 1), axis=0)
        baseline_df, shocked_df = (
            forecast.forecast_sizes(matrix_to_daily_totals(spark, matrix), test_start)
            .where(F.col("trade_date") <= shock_date)
            .drop("actual_size")
            for matrix in (pnl, shocked_pnl)
        )
        expected = rows(baseline_df)
        assert_same_rows(rows(shocked_df), expected)
        naive_forecast = pnl.abs().expanding().mean().shift()
        assert all(
            math.isclose(size, naive_forecast[name][date])
            for name, date, size, _ in expected
        )
        assert len(expected) == pnl.loc[test_start:shock_date].count().sum()


class TestSectorInference:
    def test_predicts_correct_sector_for_most_mapped_symbols(self, spark, samples):
        result = estimates.infer_symbol_sector(spark, str(samples / "sf0.1")).toPandas()
        eval_set = result[result.known_sector.notna() & (result.priced_days >= 60)]
        assert len(eval_set) >= 100
        assert (eval_set.known_sector == eval_set.predicted_sector).mean() >= 0.8
        assert (result.predicted_sector.isna() == (result.priced_days == 0)).all()

    def test_known_sector_does_not_leak_into_prediction(self, spark, awkward):
        inputs = Inputs(spark, awkward)
        other_symbols_df = inputs.industry.where("symbol != 'ONE.N'")
        remapped_df = other_symbols_df.union(
            create_local_dataframe(spark, [("ONE.N", None, "28")], schemas.INDUSTRY)
        )
        unmapped_row, singleton_sector_row = (
            infer_sectors(
                inputs.positions, IndustryMapping(industry_df, inputs.taxonomy)
            )
            .where("rsymbol = 'ONE.N'")
            .first()
            for industry_df in (other_symbols_df, remapped_df)
        )
        assert (
            unmapped_row.known_sector is None
            and singleton_sector_row.known_sector is not None
        )
        assert (
            unmapped_row.predicted_sector
            == singleton_sector_row.predicted_sector
            is not None
        )

    def test_predicts_sector_whenever_another_symbol_is_mapped(
        self, spark, example_inputs
    ):
        positions = [
            make_position("a", "2024-01-02", "AAA.N"),
            make_position("a", "2024-01-03", "DDD.N", mark=1000.0),
            make_position("a", "2024-01-03", "ZZZ.N", cmark=0.0),
            make_position("a", "2024-01-03", None),
        ]
        result_df = infer_sectors(
            create_local_dataframe(spark, positions, schemas.POSITIONS),
            example_inputs.mapping,
        )
        assert_same_rows(
            rows(result_df),
            [
                ("AAA.N", 1, "Energy", None),
                ("DDD.N", 1, None, "Energy"),
                ("ZZZ.N", 0, None, None),
            ],
        )
