"""Every query with an exact SQL statement of its result, compared with DuckDB over the same tables."""

import os

import pytest

from kestrel.plans import flowers
from tests.conftest import data_root
from tests.oracle import assert_same

# The grid queries evaluate 10,000 points; they are compared at one scale only.
SLOW = {
    "decision_grid": (flowers.decision_grid, flowers.DECISION_GRID_SQL),
    "grid_borders": (flowers.grid_borders, flowers.GRID_BORDERS_SQL),
}


@pytest.mark.parametrize("name", sorted(SLOW))
def test_grid_matches_duckdb(spark, name):
    d = os.path.join(data_root(), "sf0.001")
    fn, sql = SLOW[name]
    assert_same(fn(spark, d), d, sql)
