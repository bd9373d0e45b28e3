"""Test raw file ingestion. All malformed inputs are synthetic."""

from __future__ import annotations

import itertools

import pytest
from pyspark.sql import functions as F

from booktally import schemas
from booktally.frames import create_local_dataframe
from booktally.functions import csv_text
from booktally.plans.intake import Intake
from booktally.sources import position_files
from booktally.sources.csv_records import parse_records
from booktally.sources.folders import scan_files
from booktally.sources.inputs import Inputs, create_simulations_table
from tests.comparing import assert_same_rows, rows
from tests.datasets import BOM, HEADER, deliveries, file_name


def reference_split_line(line: str) -> list[str] | None:
    """Split a CSV line into fields with a state machine; return None if the quoting is invalid."""
    fields, state = [""], "start"
    for character in line:
        if state == "quoted" and character == '"':
            state = "closed"
        elif state == "quoted" or (state == "closed" and character == '"'):
            fields[-1], state = fields[-1] + character, "quoted"
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state == "start":
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


def reference_parse_csv(text: str) -> tuple[str | None, list[dict]]:
    """Parse CSV text into (defect, records), where each record holds its non-empty fields by name.

    If a column name is duplicated, the first occurrence is used.
    """
    lines = text.removeprefix(BOM).replace("\r\n", "\n").split("\n")
    parsed_lines = [reference_split_line(line) for line in lines if line]
    if not parsed_lines:
        return "empty", []
    if None in parsed_lines or max(map(len, parsed_lines)) > len(parsed_lines[0]):
        return "malformed", []
    records = (
        dict(reversed(list(zip(parsed_lines[0], fields))))
        for fields in parsed_lines[1:]
    )
    return None, [{k: v for k, v in record.items() if k and v} for record in records]


def test_csv_parser_matches_reference_on_all_short_inputs(spark):
    suffixes = [
        "".join(characters)
        for length in range(7)
        for characters in itertools.product('a,"\r\n', repeat=length)
    ]
    texts = [
        prefix + suffix for prefix in ("", f"{BOM}\nb,a,b\n") for suffix in suffixes
    ]
    files_df = create_local_dataframe(
        spark, enumerate(texts), "id int, csv_text string"
    )
    validated_df = files_df.withColumn(
        "defect", csv_text.defect(F.col("csv_text"))
    ).repartition(8)
    expected = [reference_parse_csv(text) for text in texts]

    assert dict(rows(validated_df, "id", "defect")) == {
        n: result[0] for n, result in enumerate(expected)
    }
    valid_df = validated_df.where("defect IS NULL")
    parsed_rows = rows(
        parse_records(valid_df, {"a": "a"}), "id", "line_no", "a", "extras"
    )
    assert {
        (n, line_no): (a, dict(extras)) for n, line_no, a, extras in parsed_rows
    } == {
        (n, line_no): (record.pop("a", None), record)
        for n, (_, records) in enumerate(expected)
        for line_no, record in enumerate(records, start=1)
    }


def test_large_files_and_fields_are_not_truncated(spark):
    note = 'say ""no"", ' * 50_000
    text = f"{HEADER},Note\n" + "A,1,2,3,4,\n" * 50_000 + f'B,1,2,3,4,"{note}"'
    file_rows = deliveries(("pos", file_name("a", "2024-01-02"), text))
    files_df = position_files.current_files(
        create_local_dataframe(spark, file_rows, schemas.POSITION_FILES)
    )
    lines_df = position_files.parse_position_lines(
        position_files.filter_valid_files(files_df)
    )
    actual_df = lines_df.agg(F.sum("pl"), F.max(F.col("extras")["Note"]))
    assert rows(actual_df) == [(4 * 50_001, note.replace('""', '"'))]


def test_only_finite_decimal_literals_parse_as_numbers(spark):
    expected = {" -1.5e2 ": -150, "+.5": 0.5, "7.": 7}
    expected |= dict.fromkeys(
        ["NaN", "inf", "1e999", "1d", "0x10", "1 2", "\t1", "e5", ".", "１"]
    )
    text = "\n".join(["RSymbol,pl", *(f"{literal},{literal}" for literal in expected)])
    lines_df = position_files.parse_position_lines(
        create_local_dataframe(spark, [(text,)], "csv_text string")
    )
    assert dict(rows(lines_df, "rsymbol", "pl")) == expected


@pytest.fixture
def tree(tmp_path):
    root = tmp_path / "daily files (50%)+"
    contents = {
        file_name("a", "2024-01-02"): HEADER.encode(),
        file_name("a_b", "2024-01-02"): b"\xff\xfe",
        f"x y/pos/{file_name('BOOK', '2024-01-02')}": HEADER.encode(),
        "Industry.csv": b"newIndustry,symbol\n5010101010,NA\n0123,B.N\n",
    }
    for name, content in contents.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    return root


def test_scan_files_returns_one_row_per_matching_file(spark, tree):
    assert_same_rows(
        rows(scan_files(spark, str(tree), "ePos_*"), "folder", "filename", "csv_text"),
        [
            (".", file_name("a", "2024-01-02"), HEADER),
            (".", file_name("a_b", "2024-01-02"), None),
            ("x y/pos", file_name("BOOK", "2024-01-02"), HEADER),
        ],
    )


@pytest.mark.parametrize(
    ("folder", "fallback", "owners"),
    [
        (".", None, [("a", "a", False)]),
        ("{simulation}/pos", None, []),
        ("{simulation}/pos", "BOOK", [("x y", "BOOK", True)]),
    ],
)
def test_fallback_prefix_applies_only_when_configured(
    spark, tree, folder, fallback, owners
):
    files_df = position_files.current_files(
        Inputs(spark, position_files=str(tree)).position_files
    )
    simulations_df = create_simulations_table(
        spark, ["a", "A", "a.b", "x y"], folder, fallback
    )
    assigned_df = position_files.assign_owners(files_df, simulations_df)
    assert rows(assigned_df, "simulation", "prefix", "used_fallback") == owners


def test_loading_one_simulation_selects_only_its_latest_file_versions(spark):
    filenames = [file_name(prefix, "2024-01-02") for prefix in "aab"]
    file_rows = deliveries(*(("pos", name, HEADER) for name in filenames))
    files_df = create_local_dataframe(spark, file_rows, schemas.POSITION_FILES)
    assert rows(
        Intake(files_df, create_simulations_table(spark, "a", "pos")).files, "file_id"
    ) == [(2,)]


@pytest.mark.parametrize("name", ["", "Industry.csv"])
def test_mapping_loads_from_csv_file_or_parent_folder(spark, tree, name):
    mapping_df = Inputs(spark, industry=str(tree / name)).mapping.classified()
    assert_same_rows(
        rows(mapping_df, "symbol", "sector_code", "sector"),
        [("NA", "50", "Energy"), ("B.N", "01", "Other")],
    )


def test_missing_or_invalid_inputs_raise_errors(spark, tree):
    with pytest.raises(ValueError, match="no symbols"):
        Inputs(
            spark, industry=str(tree / file_name("a", "2024-01-02"))
        ).industry.count()
    with pytest.raises(FileNotFoundError):
        Inputs(spark, industry=str(tree / "x y")).industry.count()
    with pytest.raises(ValueError, match="no location"):
        Inputs(spark).positions.count()
    with pytest.raises(ValueError, match="Unknown input"):
        Inputs(spark, position="somewhere")
