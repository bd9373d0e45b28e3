"""Tests for partition discovery overhead on tables with thousands of directories."""

from __future__ import annotations

import pytest

from booktally.storage.folders import ComparisonTable

LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@pytest.mark.parametrize("chosen", [None, 7])
def test_listing_parallelism_is_capped_unless_set_in_session(spark, tmp_path, chosen):
    session = spark.newSession()
    session.conf.unset(LISTING_PARALLELISM_KEY)
    if chosen:
        session.conf.set(LISTING_PARALLELISM_KEY, chosen)
    ComparisonTable(session, str(tmp_path / "totals"), "comparison_id bigint")
    parallelism_cap = max(32, 2 * spark.sparkContext.defaultParallelism)
    assert int(session.conf.get(LISTING_PARALLELISM_KEY)) == (chosen or parallelism_cap)
