"""Tests that tracked comparisons in the packed layout are replaced per comparison and period."""

from __future__ import annotations

from booktally.frames import create_local_dataframe
from booktally.scope import Periods
from booktally.storage.comparisons import (
    COMPARISON_SCHEMAS,
    ComparisonStore,
    TrackedComparisonStore,
)
from tests.comparing import rows


def test_upserts_and_deletes_periods_without_rewriting_existing_files(spark, tmp_path):
    totals_table = TrackedComparisonStore(spark, str(tmp_path), packed=True).table(
        "totals"
    )

    def replace_totals(
        upsert_keys: list[tuple], pnl: float, delete_keys: tuple = ()
    ) -> None:
        records = [
            (comparison_id, "a", 1, pnl, period)
            for comparison_id, period in upsert_keys
        ]
        totals_table.replace(
            create_local_dataframe(
                spark, records, f"{COMPARISON_SCHEMAS['totals']}, period string"
            ),
            create_local_dataframe(
                spark,
                [*upsert_keys, *delete_keys],
                "comparison_id bigint, period string",
            ),
        )

    replace_totals([(1, "2023"), (1, "2024"), (2, "2024")], 1.0)
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("part-*")}
    replace_totals([(1, "2024"), (2, "2025")], 2.0, delete_keys=((2, "2024"),))

    reopened_table = ComparisonStore(spark, str(tmp_path)).table("totals")
    actual = sorted(rows(reopened_table.read(), "comparison_id", "period", "total_pnl"))
    assert actual == [(1, "2023", 1.0), (1, "2024", 2.0), (2, "2025", 2.0)]
    assert reopened_table.read(Periods.chosen(2024)).count() == 1
    assert all(path.read_bytes() == content for path, content in original_files.items())
    assert not list(tmp_path.rglob("list=*"))
