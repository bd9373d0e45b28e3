"""Input tables for the tests. All names, amounts and malformed files are synthetic."""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from booktally import schemas
from booktally.operators.taxonomy import DEFAULT_TAXONOMY
from booktally.sources.inputs import TABLES

NAN = float("nan")
BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
HEADER = "RSymbol,Quantity,Mark,CMark,pl"

_ARROW_TYPES = {
    "string": pa.string(),
    "date": pa.date32(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

day = dt.date.fromisoformat


def evening_timestamp(date: str, minute: int = 0) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{date}T21:{minute:02d}")


def make_position(
    simulation, date, rsymbol, quantity=1.0, mark=10.0, cmark=10.0, pl=0.0, note=None
):
    return (
        simulation,
        day(date),
        rsymbol,
        quantity,
        mark,
        cmark,
        pl,
        note,
        "f.csv",
        evening_timestamp(date),
    )


def file_name(prefix: str, date: str) -> str:
    return f"ePos_{prefix}_{date.replace('-', '')}_EOD.csv"


def deliveries(*files: tuple[str, str, str | None], first_id: int = 1) -> list[tuple]:
    """Build ``position_files`` rows with increasing timestamps from (folder, name, content) tuples."""
    return [
        (
            first_id + index,
            folder,
            name,
            evening_timestamp("2025-02-01", index),
            content,
        )
        for index, (folder, name, content) in enumerate(files)
    ]


def make_arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    fields = (
        field.split() for field in getattr(schemas, table_name.upper()).split(",")
    )
    schema = pa.schema((name, _ARROW_TYPES[data_type]) for name, data_type in fields)
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every input table as Parquet. Omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLES:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


EXAMPLE_TABLES = {
    "positions": [
        make_position("base", "2023-12-28", "AAA.N", 10, 10, 11, -10),
        make_position("base", "2023-12-28", "BBB.O", -5, 20, 18, -10),
        make_position("base", "2023-12-28", "CCC.O", 2, 50, 45, 10),
        make_position("base", "2023-12-29", "AAA.N", 10, 8, 10, -20),
        make_position("base", "2023-12-29", "CCC.O", 2, 55, 50, 10),
        make_position("base", "2024-01-02", "AAA.N", 10, 14, 8, 60),
        make_position("base", "2024-01-02", "CCC.O", 2, 60, 55, 10),
        make_position("base", "2024-01-16", "AAA.N", 10, 11, 14, -30),
        make_position("base", "2024-01-16", "DDD.N", -4, 10, 10, None),
        make_position("base", "2024-01-16", "ZZZ.N", 5, 10, 9, 5),
        make_position("alt", "2023-12-28", "AAA.N", 10, 10, 9, 10),
        make_position("alt", "2024-01-02", "AAA.N", 10, 14, 10, 40),
        make_position("alt", "2024-01-16", "AAA.N", 10, 11, 12, -10),
    ],
    "industry": [
        ("AAA.N", "5010101010", "5010101010"),
        ("BBB.O", "5020101010", "5020101010"),
        ("CCC.O", "5720101010", "5720101010"),
        ("DDD.N", "9910101010", "9910101010"),
    ],
    "industry_labels": [
        (code, level, label)
        for level, labels in DEFAULT_TAXONOMY.labels.items()
        for code, label in labels.items()
    ],
    "simulations": [("base", "pos", None), ("alt", "pos", None)],
    "comparisons": [(1, 1, "base"), (1, 2, "alt")],
}

EDGE_CASE_NAMES = [
    "a",
    "A",
    "a.b",
    "a_b",
    "007",
    ' x,"y"\n=/\\ ',
    "größe 確認 😀",
    "\uff5e",
    "n" * 300,
]

_INDUSTRY_MAPPING = [
    ("ONE.N", "2010101010", "2010101010"),
    ("TWICE.N", "2010101010", "2720101010"),
    ("TWICE.N", "2010101010", "2720101010"),
    ("SAME_SECTOR.N", "2710101010", "2710101010"),
    ("SAME_SECTOR.N", None, "2720101010"),
    ("TWO_SECTORS.N", "2510101010", "2510101010"),
    ("TWO_SECTORS.N", "2510101010", "2099101010"),
    ("NA", "2110101010", "2199101010"),
    ("NO_CODE.N", "2110101010", None),
    ("SHORT.N", "2", "2"),
    ("", "", ""),
    (None, "2010101010", "2010101010"),
]

_COMPARISON_LISTS = [
    ["a", "A", "a.b", "a_b", "007"],
    EDGE_CASE_NAMES[4:],
    ["mistyped", "unmapped", "a", "copy", "mirror", "a"],
    ["constant", "a", "idle"],
    ["idle", "one_day", "A"],
    ["one_day", "other_day"],
    ["late_start", "a", "gap_year"],
    ["gap_year", "late_start"],
    ["a", "unmapped"],
    ["mistyped"],
]

_CSV_CONTENTS = [
    f"{HEADER}\nONE.N,1,2,3,4\nONE.N,1,2,3,4\nNA,5,6,7,8",
    f"{BOM}\r\n\npl,RSymbol,Mark\r\n\r\n1.5,TWICE.N,2\r\n-2,ONE.N\r\n",
    f'date,{HEADER},Note,Note,,filename\n1,ONE.N,1,2,3,4,"a, ""b"" = \\c",second,unnamed,x\n',
    f'{HEADER}\nONE.N, 1e2 ,+.5,5.,-1E-1\n"NA","1,250.5",NaN,1e999,1d\n"",n/a,0x1p3,Infinity,\t1\n',
    '"RSymbol","PnL"\n ONE.N,1\n \n,\n',
    f"{HEADER}\nONE.N,1,2,3,4\r",
    HEADER,
    f"{HEADER}\nONE.N,1,2,3,4,5\n",
    f'{HEADER}\n"ONE.N,1,2,3,4\nNA",1,2,3,4\n',
    f'{HEADER}\nON"E.N,1,2,3,4\n',
    f'{HEADER}\n"ONE".N,1,2,3,4\n',
    f"{BOM}\n\r\n",
    "",
    None,
]


def write_edge_case_tables(sample_dir: Path, folder: Path) -> str:
    """Copy the sample tables and append rows covering the edge cases their schemas allow."""
    valid_csv = _CSV_CONTENTS[0]
    edge_case_rows = {
        "positions": _make_edge_case_positions(),
        "industry": _INDUSTRY_MAPPING,
        "comparisons": [
            (-comparison_index, index * 10 - 20, name)
            for comparison_index, names in enumerate(_COMPARISON_LISTS)
            for index, name in enumerate(names)
        ],
        "simulations": [
            *(
                (name, "desk", "BOOK")
                for name in [*EDGE_CASE_NAMES, "one_day", "BOOK", "bad_dates"]
            ),
            ("copy", "desk", None),
            ("mirror", "elsewhere", "BOOK"),
        ],
        "position_files": deliveries(
            *(
                ("desk", file_name("a", f"2024-01-{day_of_month:02d}"), content)
                for day_of_month, content in enumerate(_CSV_CONTENTS, start=2)
            ),
            ("desk", file_name("A", "2024-01-02"), None),
            ("desk", file_name("A", "2024-01-02"), valid_csv),
            ("desk", file_name("A", "2024-01-03"), valid_csv),
            ("desk", file_name("A", "2024-01-03"), ""),
            ("desk", file_name("a_b", "2025-01-03"), valid_csv),
            ("desk", file_name(EDGE_CASE_NAMES[5], "2025-01-03"), valid_csv),
            ("desk", file_name("one_day", "2024-01-02"), HEADER),
            ("desk", file_name("BOOK", "2024-01-04"), valid_csv),
            ("desk", file_name("BOOK", "2024-02-29"), _CSV_CONTENTS[1]),
            ("desk", file_name("bad_dates", "2023-02-29"), valid_csv),
            ("desk", file_name("bad_dates", "1500-02-29"), valid_csv),
            ("desk", file_name("bad_dates", "0000-01-01"), valid_csv),
            ("desk", file_name("", "2024-01-02"), valid_csv),
            ("desk", file_name("a", "2024-01-02") + "\n", valid_csv),
            ("desk", "ePos_a_notes.csv", None),
            first_id=10**6,
        ),
        "industry_files": [
            (
                -1,
                evening_timestamp("2025-03-01"),
                "newIndustry,symbol\n0123,NA\n2010,NEW\n2720,NEW\n1,\n",
            ),
            (
                -2,
                evening_timestamp("2025-03-01"),
                "symbol,origIndustry\nNEW,1\n\nTWICE.N,2\n",
            ),
            (-3, evening_timestamp("2025-03-02"), 'symbol,newIndustry\nNEW,"1\n'),
            (-4, evening_timestamp("2025-03-02"), None),
        ],
    }
    for table_name in TABLES:
        edge_case_table = make_arrow_table(
            table_name, edge_case_rows.get(table_name, [])
        )
        sample_table = pq.read_table(sample_dir / f"{table_name}.parquet").cast(
            edge_case_table.schema
        )
        pq.write_table(
            pa.concat_tables([sample_table, edge_case_table]),
            folder / f"{table_name}.parquet",
        )
    return str(folder)


def _make_edge_case_positions() -> list[tuple]:
    rng = random.Random(7)
    dates = [
        str(day("2023-12-11") + dt.timedelta(days)) for days in [*range(36), 50, 51]
    ]
    symbols = [
        *dict.fromkeys(symbol for symbol, _, _ in _INDUSTRY_MAPPING),
        "one.n",
        " ONE.N",
    ]
    notes = [
        None,
        None,
        "",
        " ",
        '"',
        "\\",
        '\\"',
        "a\r\nb",
        "a\rb",
        "\n",
        "#",
        ",",
        "\0",
        "確認",
    ]

    def random_amount(low: int, high: int) -> float | None:
        return rng.choice(
            [None, NAN, 0.0, *(rng.randint(low, high) / 4 for _ in range(9))]
        )

    def random_numeric_fields() -> list:
        return [
            random_amount(-8, 8),
            random_amount(38, 42),
            random_amount(38, 42),
            random_amount(-12, 12),
        ]

    rows = [
        make_position(
            name, date, rng.choice(symbols), *random_numeric_fields(), rng.choice(notes)
        )
        for name in EDGE_CASE_NAMES
        for date in rng.sample(dates, 35)
        for _ in range(6)
    ]
    rows += [
        (*row[:-1], row[-1] + dt.timedelta(hours=51)) for row in rng.sample(rows, 40)
    ]
    simulation_a_rows = [row[1:] for row in rows if row[0] == "a"]
    rows += [("copy", *row) for row in simulation_a_rows]
    rows += [
        ("mirror", *row[:5], row[5] and -row[5], *row[6:]) for row in simulation_a_rows
    ]
    rows += [make_position("constant", date, "ONE.N", pl=0.1) for date in dates]
    rows += [make_position("idle", date, "ONE.N", 0.0, pl=None) for date in dates]
    rows += [make_position("unmapped", date, None, pl=1.0) for date in dates]
    rows += [
        make_position("late_start", date, "NA", pl=random_amount(-9, 9))
        for date in dates[25:]
    ]
    return [
        *rows,
        make_position("one_day", "2024-01-02", "ONE.N", pl=-5.0),
        make_position("other_day", "2024-01-03", "ONE.N", pl=-5.0),
        make_position("gap_year", "2022-06-01", "NA", pl=3.0),
        make_position("gap_year", "2022-06-02", "NA", pl=-3.0),
        (
            *make_position("gap_year", "2024-01-08", "NA")[:-1],
            dt.datetime(2024, 3, 10, 2, 30),
        ),
    ]
