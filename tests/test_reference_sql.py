"""Queries against reference SQL (DuckDB) over the given tables."""

import os

import pytest

import oracle
from sensorlake.plans import batch


def test_metric_invariants_hold(spark, data_dir):
    rows = {r["check_name"]: r for r in batch.metric_invariants_check(spark, f"{data_dir}/sf0.01").collect()}
    assert set(rows) == {"same_keys", "battery_equal", "errors_equal", "critical_le_low", "count_sum"}
    assert all(r["passed"] and r["violations"] == 0 for r in rows.values())
