"""Tests that daily group rows are pre-aggregated before the next shuffle."""

from __future__ import annotations

import pytest

from booktally.operators import attribution
from tests.volumes.shuffles import count_shuffled_rows

DAILY_AGGREGATIONS = {
    "group_days": attribution.group_days,
    "group_pnl": attribution.group_pnl,
    "with_unmatched": attribution.group_pnl_with_unmatched,
    "of_enriched": lambda df, mapping: attribution.compute_group_days_from_enriched(
        mapping.enrich(df)
    ),
}


@pytest.mark.parametrize("name", DAILY_AGGREGATIONS)
def test_summary_shuffle_volume_is_bounded_by_position_count(history, configure, name):
    configure({"spark.sql.shuffle.partitions": 64})
    summary_df = attribution.compute_group_performance(
        DAILY_AGGREGATIONS[name](history.positions, history.mapping)
    )
    assert count_shuffled_rows(summary_df) < 1.1 * history.positions.count()
    assert summary_df.count() == 41 * 4
