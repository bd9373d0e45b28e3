"""Test jobs against nested folders on disk. All files, including malformed ones, are synthetic."""

from __future__ import annotations

import datetime as dt
import os
from pathlib import Path

import pytest

from booktally.frames import create_local_dataframe
from booktally.plans.folder_tree import combine_folder_tree, track_folder_changes
from booktally.schemas import SIMULATIONS
from booktally.sources import file_tree
from booktally.sources.file_tree import FileTree
from booktally.storage.keyed import KeyedTable
from tests.comparing import assert_same_rows, rows
from tests.datasets import HEADER, file_name

INDUSTRY_MAPPING_CSV = (
    "symbol,newIndustry\nAAA.N,5010101010\nTWICE.N,5010101010\nTWICE.N,5720101010\n"
)
FILES = {
    "Industry.csv": INDUSTRY_MAPPING_CSV,
    f"pos/{file_name('a', '2024-01-02')}": f'{HEADER},note,date\nAAA.N,1,2,3,4," x, ""y""",bad\n',
    f"pos/{file_name('a', '2024-01-03')}": "Note,pl,RSymbol,sector\n007,1.5,TWICE.N\n,n/a,ZZZ,mine",
    f"pos/{file_name('a', '2024-01-04')}": f"{HEADER}, é\n",
    f"pos/{file_name('a', '2024-01-05')}": f'{HEADER},unseen\n"AAA',
    f"pos/{file_name('a', '2024-02-30')}": HEADER,
    f"pos/{file_name('A', '2024-01-02')}": f"{HEADER}\nAAA.N,1,1,1,9\nAAA.N,1,1,1,9\n",
    f"pos/{file_name('emptied', '2024-01-02')}": "",
    f"pos/{file_name('BOOK', '2024-01-02')}": f"{HEADER}\nAAA.N,1,1,1,100\n",
    "pos/notes.txt": "",
    "pos/.DS_Store": "x",
    f"runs/b+1/pos/{file_name('BOOK', '2024-01-02')}": f"{HEADER}\nAAA.N,1,1,1,7\n",
    "elsewhere/unlisted.txt": "x",
}
SIMULATION_ROWS = [
    ("a", "pos", "BOOK"),
    ("A", "pos", None),
    ("emptied", "pos", "BOOK"),
    ("b", "runs/b+1/pos", "BOOK"),
    ("lost", "no/such/folder", "BOOK"),
]


def write_files(root: Path, files: dict[str, str], mtime: float = 86_400) -> None:
    for name, text in files.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(text.encode())
        os.utime(path, (mtime, mtime))


@pytest.fixture(params=["mounted", "through Hadoop"])
def location(request, tmp_path) -> str:
    """Return the temp folder as either a mounted path executors can list or a Hadoop-only path."""
    return (
        str(tmp_path)
        if request.param == "mounted"
        else request.getfixturevalue("hadoop_only")
    )


def test_manifest_lists_every_file_with_size_and_utc_mtime(
    spark, tmp_path, location, configure, monkeypatch
):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    monkeypatch.setattr(file_tree, "_NAMES_PER_PAGE", 2)
    files = {
        "top": "é",
        "a/.x": "",
        "a/_x": "",
        "a/x": "1",
        "A/x": "22",
        "_b/c/d/5% +#": "3",
    }
    write_files(tmp_path, files, 86_400.25)
    (tmp_path / "bare").mkdir()
    modified_at = dt.datetime(1970, 1, 2, microsecond=250_000)
    expected = [
        (str(Path(name).parent), Path(name).name, len(text.encode()), modified_at)
        for name, text in files.items()
    ]
    tree = FileTree.at(spark, location)
    assert_same_rows(rows(tree.manifest()), expected)
    folders_df = create_local_dataframe(
        spark, zip([".", "A", "A", "_b", "absent"]), "folder string"
    )
    assert_same_rows(rows(tree.manifest(folders_df)), [expected[0], expected[4]])


def test_missing_root_raises_instead_of_reporting_files_as_removed(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        track_folder_changes(spark, str(tmp_path / "unmounted"), str(tmp_path))


def test_changes_are_detected_against_last_successful_scan(
    spark, tmp_path, monkeypatch
):
    def scan_changes() -> dict:
        changes_df = track_folder_changes(
            spark, str(tmp_path), str(tmp_path / "manifest")
        )
        change_rows = rows(
            changes_df, "filename", "change_type", "old_bytes", "new_bytes"
        )
        return {name: rest for name, *rest in change_rows}

    write_files(
        tmp_path, dict.fromkeys(["grown", "touched", "rewritten", "removed"], "ab")
    )
    assert list(scan_changes().values()) == [["added", None, 2]] * 4
    write_files(tmp_path, {"grown": "abc", "rewritten": "xy", "deep/added": ""})
    write_files(tmp_path, {"touched": "ab"}, 90_000)
    (tmp_path / "removed").unlink()
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTable, "replace", lambda *_: 1 / 0)
        scan_changes()
    assert scan_changes() == {
        "grown": ["changed", 2, 3],
        "touched": ["changed", 2, 2],
        "rewritten": ["same", 2, 2],
        "removed": ["removed", 2, None],
        "added": ["added", None, 0],
    }
    assert [change_type for change_type, *_ in scan_changes().values()] == ["same"] * 4
    change_log_df = spark.read.parquet(str(tmp_path / "manifest/changes"))
    assert dict(rows(change_log_df.groupBy("scan").count())) == {0: 4, 1: 4}
