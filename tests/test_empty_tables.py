"""Tests that every query handles empty input tables."""

import pytest

from tests.awkward import write_tables
from tillstream.plans.registry import discover_queries

# These queries summarize tables or jobs, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "catalog_datasets": 3,
    "compare_schemas": 17,
    "profile_flat_lines": 15,
    "supervise_streams": 4,
    "tax_totals": 1,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"), {}, files=1)


@pytest.mark.parametrize("name", discover_queries())
def test_query_runs_on_empty_tables(spark, empty_dir, name):
    assert len(
        discover_queries()[name](spark, empty_dir).collect()
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
