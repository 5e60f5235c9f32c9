"""Tests that every query runs successfully on empty warehouse tables."""

import pytest

from riderisk.catalog import discover_named_queries
from tests.support import collect_sorted_rows

# Table summaries and statistical tests return rows even when the input is empty.
FIXED_ROW_COUNTS = {
    "run_risk_analysis": 7,
    "risk_scenarios": 3,
    "exploration_report": 32,
    "collision_quality": 2,
    "actuarial_statistics": 1,
    "exposure_correlation": 1,
    "exposure_regression": 1,
    "night_day_welch": 1,
}


@pytest.mark.parametrize("name", discover_named_queries())
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        collect_sorted_rows(discover_named_queries()[name].run(spark, empty_dir))
    ) == FIXED_ROW_COUNTS.get(name, 0)
