"""Test the skew-handling utilities against brute-force results and check physical query plans."""

from __future__ import annotations

import itertools
import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe
from booktally.operators.attribution import group_days
from booktally.queries import attribution, comparison, holdings
from booktally.scaling.components import find_connected_components
from booktally.scaling.execution import run_concurrently, materialize, work_folder
from booktally.scaling.joins import fan_out_join, lookup_join
from booktally.scaling.ranking import with_distributed_row_number
from booktally.scaling.sizes import estimate_partition_count, fits_broadcast
from booktally.scaling.tiles import generate_ordered_pairs, group_by_tile
from booktally.scope import Periods
from booktally.sources.inputs import Inputs
from tests.comparing import assert_same_rows, rows


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def largest_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    return spark.range(0, 4000, 1, 8).selectExpr(
        "id", "if(id % 2 = 0, 0, id % 100) AS key"
    )


@pytest.fixture
def many_partitions(configure, nothing_fits_broadcast):
    configure({"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False})


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_plain_join(spark, skewed, how):
    lookup_df = create_local_dataframe(
        spark, [(0, "x"), (0, "y"), (1, "z"), (None, "n")], "key long, v string"
    )
    facts_df = skewed.withColumn("key", F.nullif("key", F.lit(3)))
    joined_df = lookup_join(facts_df, lookup_df, ["key"], how, spread_by=["id"])
    assert "Broadcast" not in get_executed_plan(joined_df)
    assert_same_rows(rows(joined_df), rows(facts_df.join(lookup_df, "key", how)))


@pytest.mark.usefixtures("many_partitions")
@pytest.mark.parametrize("join", [lookup_join, fan_out_join])
def test_hot_key_is_distributed_across_partitions(spark, skewed, join):
    details_df = spark.range(300).selectExpr("id % 100 AS key", "id AS detail")
    joined_df = join(skewed, details_df, ["key"], spread_by=["id"])
    assert largest_partition_fraction(skewed.join(details_df, "key")) >= 0.5
    assert largest_partition_fraction(joined_df) < 0.2
    assert joined_df.count() == 3 * 4000


@pytest.mark.usefixtures("nothing_fits_broadcast")
def test_aqe_splits_skewed_partitions_when_salting_is_ineffective(
    spark, skewed, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 32,
            "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 1000,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": 1000,
        }
    )
    lookup_df = spark.range(200).groupBy((F.col("id") % 100).alias("key")).count()
    sums_df = (
        lookup_join(skewed, lookup_df, ["key"], spread_by=["key"])
        .groupBy("key", "id")
        .sum("count")
    )
    sums_df.collect()
    assert "skew=true" in get_executed_plan(sums_df)


@pytest.mark.parametrize("simulations", [8, 4000])
def test_baseline_in_many_comparisons_avoids_skew_at_default_broadcast_threshold(
    spark, simulations
):
    entries_df = materialize(
        spark.range(27_000).selectExpr("id AS comparison_id", "0L AS simulation")
    )
    daily_df = spark.range(0, 567 * simulations, 1, 8).selectExpr(
        "id div 567 AS simulation", "id"
    )
    assert fits_broadcast(entries_df) and fits_broadcast(daily_df) == (simulations == 8)
    joined_df = fan_out_join(
        entries_df, daily_df, ["simulation"], spread_by=["comparison_id"]
    )
    assert largest_partition_fraction(joined_df) < 0.2


def test_table_small_only_when_compressed_is_not_broadcast(spark):
    key_expr = "concat(repeat('x', 100), id div 100000) AS simulation"
    lookup_df = materialize(spark.range(10**7).selectExpr(key_expr))
    facts_df = spark.range(10**9).selectExpr(key_expr, "id")
    assert "Broadcast" in get_executed_plan(facts_df.join(lookup_df, "simulation"))
    assert "Broadcast" not in get_executed_plan(
        lookup_join(facts_df, lookup_df, ["simulation"], spread_by=["id"])
    )


def test_partition_count_scales_with_input_size(spark, configure):
    configure({"spark.sql.shuffle.partitions": 5000})
    assert (
        estimate_partition_count(spark.range(10))
        == spark.sparkContext.defaultParallelism
    )
    assert estimate_partition_count(spark.range(10**11).groupBy().count()) == 5000
    assert estimate_partition_count(spark.range(10**13)) > 200_000


def test_distributed_row_number_matches_window_row_number(skewed, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    order_by = [F.desc(F.hash("id") % 10), F.col("id")]
    expected_df = skewed.select(
        "*", F.row_number().over(Window.partitionBy("key").orderBy(order_by))
    )
    assert_same_rows(
        rows(with_distributed_row_number(skewed, ["key"], order_by, "n")),
        rows(expected_df),
    )


def test_each_pair_is_generated_once_and_tile_size_is_bounded(spark):
    items = [
        (group, item) for group, size in enumerate([1, 2, 90]) for item in range(size)
    ]
    df = create_local_dataframe(spark, items, "g int, item int")
    assert_same_rows(
        rows(generate_ordered_pairs(df, ["g"], "item", block_size=8)),
        [(g, a, b) for (g, a), (h, b) in itertools.combinations(items, 2) if g == h],
    )
    assert max(rows(group_by_tile(df, ["g"], "item", 8).count(), "count")) < (40,)


def test_finds_connected_components_of_chain_and_star_graphs(spark):
    chain = random.Random(1).sample(range(60), 60)
    edges = [
        *itertools.pairwise(chain),
        *((199, leaf) for leaf in range(100, 150)),
        (300, 301),
    ]
    edges_df = create_local_dataframe(
        spark, ((max(edge), min(edge)) for edge in edges), "node int, parent int"
    )
    assert dict(rows(find_connected_components(edges_df))) == {
        **dict.fromkeys(range(1, 60), 0),
        **dict.fromkeys([*range(101, 150), 199], 100),
        301: 300,
    }


def test_materialize_writes_to_shared_directory(spark):
    shared_dir = work_folder(spark, "any").rpartition("/")[0].removeprefix("file:")
    assert all(shared_dir in path for path in materialize(spark.range(3)).inputFiles())


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    def make_stub_session(conf: dict):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    configured_session = make_stub_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert work_folder(configured_session, "run").startswith("hdfs:///shared/run-")
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        work_folder(make_stub_session({}), "run")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


@pytest.mark.usefixtures("nothing_fits_broadcast")
@pytest.mark.parametrize(
    "query",
    [
        attribution.group_summary,
        attribution.weekly_pnl_grid,
        attribution.exposure_concentration,
        holdings.position_turnover,
        comparison.pairwise_pnl_difference,
        comparison.group_pnl_spread,
    ],
)
def test_large_table_plans_avoid_broadcast_cross_join_single_partition_and_udfs(
    spark, example, query
):
    forbidden_pattern = "Broadcast|CartesianProduct|SinglePartition|Python|Pandas"
    assert not re.search(forbidden_pattern, get_executed_plan(query(spark, example)))


def test_daily_totals_prune_columns_and_partially_aggregate_before_shuffle(
    spark, awkward
):
    plan = get_executed_plan(attribution.daily_total_pnl(spark, awkward))
    assert "struct<simulation:string,trade_date:date,rsymbol:string,pl:double>" in plan
    assert re.search(
        r"(?s)Exchange hashpartitioning.*partial_sum.*BroadcastHashJoin", plan
    )


@pytest.mark.parametrize(
    "query",
    [
        attribution.top_bottom_symbols,
        holdings.symbol_crowding,
        comparison.sharpe_extremes,
    ],
)
def test_top_n_limit_is_applied_before_shuffle(spark, example, query):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(query(spark, example))
    )


def test_year_filter_is_pushed_down_to_scan(spark, example):
    filtered_df = Periods.chosen(year=2024).split(Inputs(spark, example).positions)
    assert "GreaterThanOrEqual(trade_date,2024-01-01)" in get_executed_plan(filtered_df)


def test_daily_group_aggregation_shuffles_positions_once(spark, awkward):
    inputs = Inputs(spark, awkward)
    plan = get_executed_plan(group_days(inputs.positions, inputs.mapping))
    assert plan.count("Exchange hashpartitioning(simulation") == 1
