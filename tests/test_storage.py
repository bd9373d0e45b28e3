"""Tests for table storage: lossless round trips and overwrites limited to a run's scope."""

from __future__ import annotations

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from booktally.frames import create_local_dataframe
from booktally.scope import EACH_YEAR, Periods
from booktally.storage.folders import PeriodTable
from booktally.storage.keyed import KeyedTable
from booktally.storage.simulations import LAYOUTS, open_simulation_table, store_overview
from tests.comparing import assert_same_rows, read_data_files, count_spark_jobs, rows
from tests.datasets import EDGE_CASE_NAMES, BOM

NOTES_SCHEMA = "simulation string, note string, amount double"
SPECIAL_STRINGS = st.sampled_from(
    ['"', ",", "\\", "\n", "\r", "\r\n", " ", "\t", "#", "\0", BOM, "null"]
)
TEXTS = st.lists(
    SPECIAL_STRINGS | st.characters(exclude_categories=["Cs"]), max_size=6
).map("".join)


@settings(max_examples=4, deadline=None, derandomize=True, phases=[Phase.generate])
@given(
    st.lists(
        st.tuples(
            st.sampled_from(["", "#", *EDGE_CASE_NAMES]),
            st.none() | TEXTS,
            st.none() | st.floats(allow_nan=False),
        ),
        min_size=150,
    )
)
def test_csv_round_trip_is_lossless(spark, tmp_path_factory, records):
    table = open_simulation_table(
        spark, str(tmp_path_factory.mktemp("csv") / "notes"), NOTES_SCHEMA, "csv"
    )
    table.replace(create_local_dataframe(spark, records, NOTES_SCHEMA), None)
    assert sorted(map(repr, rows(table.read()))) == sorted(map(repr, records))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_replace_overwrites_or_deletes_only_simulations_in_scope(
    spark, tmp_path, layout
):
    table = open_simulation_table(spark, str(tmp_path / "notes"), NOTES_SCHEMA, layout)
    table.replace(
        create_local_dataframe(
            spark, [(name, "old", 1.0) for name in "aAbc"], NOTES_SCHEMA
        ),
        None,
    )
    replaced_partitions = ("book=a/", "book=b/")
    untouched_files = {
        path: content
        for path, content in read_data_files(tmp_path).items()
        if not any(partition in path for partition in replaced_partitions)
    }

    table.replace(
        create_local_dataframe(spark, [("a", "new", 2.0)], NOTES_SCHEMA), ["a", "b"]
    )

    reopened_table = open_simulation_table(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
    assert dict(rows(reopened_table.read(), "simulation", "note")) == {
        "a": "new",
        "A": "old",
        "c": "old",
    }
    assert (
        untouched_files and untouched_files.items() <= read_data_files(tmp_path).items()
    )
    if layout != "packed":
        assert spark.read.load(table.path, layout, header=True).count() == 3


def test_clearing_partitions_removes_directories_without_extra_spark_jobs(
    spark, tmp_path
):
    table = open_simulation_table(spark, str(tmp_path / "notes"), NOTES_SCHEMA, "csv")
    names = [f"s{i}" for i in range(30)]
    empty_df = create_local_dataframe(spark, [], NOTES_SCHEMA)
    table.replace(
        create_local_dataframe(
            spark, [(name, "old", 1.0) for name in names], NOTES_SCHEMA
        ),
        None,
    )
    single_partition_jobs = count_spark_jobs(
        spark, lambda: table.replace(empty_df, names[:1])
    )
    assert (
        count_spark_jobs(spark, lambda: table.replace(empty_df, names[:-1]))
        <= single_partition_jobs
    )
    assert [path.name for path in (tmp_path / "notes.csv").glob("book=*")] == [
        "book=s29"
    ]
    table.replace(empty_df, None)
    assert rows(table.read()) == []


def test_store_overview_writes_single_file_and_preserves_other_simulations(
    spark, tmp_path
):
    location = str(tmp_path / "status")
    old_df = create_local_dataframe(
        spark, [(name, "old", 1.0) for name in "abc"], NOTES_SCHEMA
    )
    store_overview(location, old_df, None, "csv")
    new_df = create_local_dataframe(spark, [("a", "new", 2.0)], NOTES_SCHEMA)
    assert rows(store_overview(location, new_df, ["a", "b"], "csv")) == rows(new_df)
    [content] = read_data_files(tmp_path).values()
    assert sorted(content.decode().split()) == [
        "a,new,2.0",
        "c,old,1.0",
        "simulation,note,amount",
    ]


def test_read_prunes_partitions_to_selected_simulations(spark, tmp_path):
    table = open_simulation_table(spark, str(tmp_path / "notes"), NOTES_SCHEMA)
    table.replace(
        create_local_dataframe(
            spark, [(name, "", 1.0) for name in EDGE_CASE_NAMES], NOTES_SCHEMA
        ),
        None,
    )
    partition_dirs = [
        path.name.lower() for path in (tmp_path / "notes.parquet").glob("book=*")
    ]
    # Add a corrupt file so that any read that scans this partition fails.
    (tmp_path / "notes.parquet" / "book=a" / "part-1.parquet").write_text("not Parquet")

    assert len(set(partition_dirs)) == len(EDGE_CASE_NAMES)
    other_names = EDGE_CASE_NAMES[1:]
    for selection in (
        other_names,
        create_local_dataframe(spark, zip(other_names), "simulation string"),
    ):
        assert_same_rows(
            rows(table.read(selection), "simulation"), list(zip(other_names))
        )


def test_replace_overwrites_only_periods_in_scope(spark, tmp_path):
    table = PeriodTable(spark, str(tmp_path / "totals"), "comparison_id bigint")

    def replace_and_read(periods: Periods, *records: tuple) -> dict:
        table.replace(
            create_local_dataframe(
                spark, records, "period string, comparison_id bigint"
            ),
            periods,
        )
        return dict(rows(table.read(), "period", "comparison_id"))

    replace_and_read(Periods(all_years=True), ("all", 1), ("2022", 1), ("2023", 1))
    single_year = Periods.chosen(year=2023, all_years=True)
    assert replace_and_read(single_year, ("2023", 2)) == {
        "all": 1,
        "2022": 1,
        "2023": 2,
    }
    assert replace_and_read(EACH_YEAR, ("2023", 3)) == {"all": 1, "2023": 3}


class TestKeyedTable:
    @pytest.fixture(autouse=True)
    def open_table(self, spark, tmp_path):
        self.spark = spark
        self.table = KeyedTable(
            spark, str(tmp_path), "key string, n int", ["key"], compact_after=3
        )

    def frame(self, *records):
        return create_local_dataframe(self.spark, records, "key string, n int")

    def stored(self, before=None):
        return sorted(rows(self.table.read(before)))

    def test_upsert_replaces_or_deletes_all_rows_for_a_key(self):
        assert self.stored() == []
        self.table.upsert(self.frame(("a", 1), ("a", 1), ("b", 2), ("c", 3)))
        previous_df = self.table.read()
        self.table.upsert(
            self.frame(("a", 4), ("d", 5), ("d", 5)), keys=self.frame(("b", 0))
        )
        assert self.stored() == [("a", 4), ("c", 3), ("d", 5), ("d", 5)]
        assert previous_df.count() == 4
        assert (
            sorted(rows(KeyedTable.open(self.spark, self.table.path).read()))
            == self.stored()
        )

    def test_upsert_is_idempotent_per_version(self):
        for version in (0, 0, 1, 1):
            self.table.upsert(
                self.frame(("a", version), (f"only {version}", 9)), version
            )
        assert self.stored() == [("a", 1), ("only 0", 9), ("only 1", 9)]
        assert self.stored(before=1) == [("a", 0), ("only 0", 9)]

    def test_failed_upsert_leaves_table_unchanged(self):
        self.table.upsert(self.frame(("a", 1)))
        fail_on_last_row = F.when(F.col("id") < 7, F.col("id")).otherwise(
            F.raise_error("lost")
        )
        failing_df = self.spark.range(8).select(
            F.lit("a").alias("key"), fail_on_last_row.alias("n")
        )
        with pytest.raises(Exception, match="lost"):
            self.table.upsert(failing_df)
        assert self.stored() == [("a", 1)]
        self.table.upsert(self.frame(("a", 2)))
        assert self.stored() == [("a", 2)]

    def test_changes_are_compacted_into_a_snapshot(self):
        for version in range(5):
            self.table.upsert(self.frame(("a", version), (f"only {version}", 9)))
        assert self.stored() == [
            ("a", 4),
            *((f"only {version}", 9) for version in range(5)),
        ]
        superseded_dirs = self.table.superseded()
        active_files = (
            self.table.read().inputFiles() + self.table.read(before=4).inputFiles()
        )
        assert len(superseded_dirs) == 4
        assert not any(
            directory in path for directory in superseded_dirs for path in active_files
        )

    def test_retire_cleans_up_only_superseded_directories_written_by_same_instance(
        self,
    ):
        previous_run_table = KeyedTable(
            self.spark, self.table.path, self.table.schema, ["key"]
        )
        for version, table in enumerate(
            [previous_run_table, self.table, self.table, self.table]
        ):
            table.replace(self.frame(("a", version)))
        self.table.retire()
        [remaining_dir] = self.table.superseded()
        assert "/0000000000-" in remaining_dir
        assert (self.stored(before=3), self.stored()) == ([("a", 2)], [("a", 3)])
