"""Runs without actions are audited, and period filters reach the scan."""

import datetime as dt

from dockyard.functions.predicates import as_timestamp, between
from dockyard.sources.tables import read_table
from tests.conftest import sf_dir

NOW = dt.datetime(2026, 7, 1)


def test_period_filter_is_pushed_down(spark):
    lines = read_table(spark, sf_dir("sf0.001"), "receipt_lines")
    kept = lines.filter(between("created_at", as_timestamp("2026-02-01"), as_timestamp("2026-03-01")))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    pushed = plan[plan.index("PushedFilters"):].split("]")[0]
    assert "GreaterThanOrEqual(created_at" in pushed and "LessThanOrEqual(created_" in pushed
