"""End-to-end CLI tests, from CSV input directories to rendered reports."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from itertools import combinations
from pathlib import Path

import pytest

from booktally import cli
from booktally.queries import jobs
from tests.comparing import rows
from tests.datasets import (
    EXAMPLE_TABLES,
    HEADER,
    file_name,
    make_position,
    write_tables,
)

# The synthetic "alt" name would break a table or render as markup if it weren't escaped.
NAMES = {"base": "base", "alt": "<b>alt|*&"}


class PageTextParser(HTMLParser):
    """Extract the text of an HTML page and assert that its tags are balanced."""

    def __init__(self, markup: str):
        super().__init__()
        self.open_tags = []
        self.tags = set()
        self.texts = []
        self.feed(markup)
        assert self.open_tags == []

    def handle_starttag(self, tag, attrs):
        self.tags.add(tag)
        if tag != "meta":
            self.open_tags.append(tag)

    def handle_endtag(self, tag):
        assert self.open_tags.pop() == tag

    def handle_data(self, data):
        self.texts.append(data)


@pytest.fixture(scope="module")
def output(spark, tmp_path_factory) -> Path:
    root = tmp_path_factory.mktemp("desk")
    for simulation, date, *fields in (row[:7] for row in EXAMPLE_TABLES["positions"]):
        path = root / NAMES[simulation] / "pos" / file_name("BOOK", str(date))
        path.parent.mkdir(parents=True, exist_ok=True)
        line = ",".join("" if field is None else str(field) for field in fields)
        path.write_text(f"{path.read_text() if path.exists() else HEADER}\n{line}")
    mapping = [("symbol", "origIndustry", "newIndustry"), *EXAMPLE_TABLES["industry"]]
    (root / "Industry.csv").write_text("\n".join(map(",".join, mapping)))
    options = {
        "--position-files": root,
        "--industry": root,
        "--folder": "{simulation}/pos",
        "--fallback-prefix": "BOOK",
        "--layout": "csv",
        "--output": root / "out",
    }
    arguments = [f"{name}={value}" for name, value in options.items()]
    cli.main(
        [
            "run",
            f"base,{NAMES['alt']}",
            "absent",
            "--compare",
            "--all-years",
            *arguments,
        ]
    )
    return root / "out"


def document(output_dir: Path, pattern: str) -> str:
    [path] = output_dir.glob(f"{pattern}/*_report.md")
    return path.read_text("utf-8")


def test_simulation_without_files_does_not_abort_run(spark, output):
    status_df = spark.read.csv(
        str(output / "run_status.csv"), header=True, inferSchema=True
    )
    assert {
        row.simulation: (row.status, row.comparisons_won) for row in status_df.collect()
    } == {
        "base": ("ok", 0),
        NAMES["alt"]: ("ok", 1),
        "absent": ("no_data", 0),
    }


def test_writes_markdown_and_html_per_simulation_and_period(output):
    assert Counter(
        path.name for path in output.rglob("documents/**/*") if path.is_file()
    ) == {
        "analysis_report.md": 2,
        "analysis_report.html": 2,
        "comparison_report.md": 3,
        "comparison_report.html": 3,
    }


def test_report_and_chart_tables_are_plain_csv(spark, output):
    def read_base_rows(table: str, *columns: str) -> list[tuple]:
        df = spark.read.csv(f"{output}/{table}.csv", header=True, inferSchema=True)
        return rows(df.where("simulation = 'base'"), *columns)

    assert sorted(read_base_rows("report/monthly_pnl", "total_pnl")) == [(-20,), (45,)]
    assert sorted(read_base_rows("charts/drawdown", "drawdown")) == [
        (-30,),
        (-10,),
        (0,),
        (0,),
    ]
    assert ("Energy", 60) in read_base_rows(
        "charts/weekly_pnl", "group_label", "total_pnl"
    )
    assert ("Energy", 1) in read_base_rows(
        "charts/group_correlation", "group_a", "correlation"
    )
    curve = read_base_rows(
        "comparison/charts/cumulative_pnl", "period", "cumulative_pnl"
    )
    assert sorted(pnl for period, pnl in curve if period == "all") == [-10, 30, 60]


def test_simulation_report_contains_expected_lines_in_order(output):
    lines = document(output, "report/documents/book=base").splitlines()
    expected = [
        "# P&L analysis of base",
        "- Total P&L: $25.00, unmapped symbols included",
        "- Deepest drawdown: -$30.00 on 2024-01-16",
        "- Steadiest sector: Information Technology; most volatile: Energy",
        "## Performance by sector",
        "| Information Technology | $30.00 | $110 | 0.00 | 100.0% | 3 | 3 |",
        "| Energy | -$10.00 | $82 | -0.95 | 25.0% | 1 | 4 |",
        "| ZZZ.N | $5.00 | 5 | 10.00 | unmapped |",
        "| 2023-12 | -$20.00 |",
        "| 2024-01 | $45.00 |",
        "| Energy | $110 | 55.0% | 2024-01-16 |",
    ]
    assert list(dict.fromkeys(line for line in lines if line in expected)) == expected


def test_recommendations_are_computed_per_year(output):
    reports_dir = "comparison/report/documents"
    assert "- For the most P&L, choose base." in document(
        output, f"{reports_dir}/period=2024/*"
    )
    assert r"choose \<b\>alt\|\*&." in document(output, f"{reports_dir}/period=2023/*")


def test_html_is_well_formed_and_escapes_names(output):
    for path in output.rglob("*.html"):
        page = PageTextParser(path.read_text("utf-8"))
        assert "table" in page.tags and "b" not in page.tags
        assert "book=base" in path.parts or any(
            NAMES["alt"] in text for text in page.texts
        )


def test_simulation_documents_query_returns_both_formats(spark, example):
    documents_df = jobs.simulation_report_documents(spark, example)
    result = rows(documents_df, "simulation", "format", "document")
    texts = {(simulation, fmt): text for simulation, fmt, text in result}
    assert len(result) == len(texts) == 4
    assert "- Best day: $40.00 on 2024-01-02" in texts["alt", "markdown"].splitlines()
    assert (
        "Best day: $70.00 on 2024-01-02" in PageTextParser(texts["base", "html"]).texts
    )


def test_comparison_documents_show_members_side_by_side_and_recommend_by_objective(
    spark, example
):
    result = rows(
        jobs.comparison_report_documents(spark, example), "period", "format", "document"
    )
    texts = {(period, fmt): text for period, fmt, text in result}
    assert len(result) == len(texts) == 6
    for snippet in (
        "| Sector | base | alt |\n| --- | ---: | ---: |\n| Energy | -$10.00 | $40.00 |\n",
        "- For the most winning days, choose alt (66.7%).",
        "- For the shallowest drawdown, choose alt (-$10.00).",
        "| volatility | alt | $25.17 | base | $44.35 |",
        "| alt vs base | $20.00 | 100.0% |",
    ):
        assert snippet in texts["all", "markdown"]
    assert "<tr><th>Sector</th><th>base</th><th>alt</th></tr>" in texts["2024", "html"]


def test_large_comparison_paginates_all_pairs_into_numbered_files(spark, tmp_path):
    names = [f"s{n}" for n in range(143)]
    dates = ["2024-01-02", "2024-01-03", "2024-01-04"]
    tables = EXAMPLE_TABLES | {
        "positions": [
            make_position(
                name, date, "AAA.N", pl=float(n * 7**day_index % 151 + day_index)
            )
            for n, name in enumerate(names)
            for day_index, date in enumerate(dates)
        ],
        "simulations": [(name, "pos", None) for name in names],
        "comparisons": [(1, n, name) for n, name in enumerate(names, 1)],
    }
    result = jobs.comparison_report_documents(
        spark, write_tables(tmp_path, **tables), 10_000
    )
    result = rows(result.where("period = 'all'"), "format", "part", "document")
    texts = {(fmt, part): text for fmt, part, text in result}
    assert len(result) == len(texts) == 4
    pairs = list(combinations(names, 2))
    expected_labels = [
        label for a, b in pairs for label in (f"{b} vs {a}", f"{a}_vs_{b}")
    ]
    for fmt in ("markdown", "html"):
        actual_labels = re.findall(
            r"(?:\| |<td>)(s\d+.vs.s\d+)", texts[fmt, 1] + texts[fmt, 2]
        )
        assert Counter(actual_labels) == Counter(expected_labels)
        assert (
            "go on in comparison_report_2." in texts[fmt, 1]
            and "go on" not in texts[fmt, 2]
        )
    assert (
        "Comparison 1, whole history, part 2" in PageTextParser(texts["html", 2]).texts
    )
    markdown = texts["markdown", 1] + texts["markdown", 2]
    pnl_gaps = [float(gap) for gap in re.findall(r"vs s\d+ \| -?\$([\d.]+)", markdown)]
    assert len(pnl_gaps) == len(pairs) and pnl_gaps == sorted(pnl_gaps, reverse=True)


def test_compare_command_runs_on_stored_results(output, tmp_path, capsys):
    path_args = [f"--output={output}", f"--comparison-output={tmp_path}"]
    cli.main(["compare", NAMES["alt"], "base", "--year=2023", *path_args])
    assert "-20.0" in capsys.readouterr().out
    assert [path.name for path in (tmp_path / "totals.csv").glob("period=*")] == [
        "period=2023"
    ]
