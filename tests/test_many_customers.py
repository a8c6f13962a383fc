"""Joins and sums whose memory must not grow with the busiest customer or the number of orders. All rows are made up."""

from __future__ import annotations

import pytest

from larder.operators import reporting
from larder.plans import audits, dashboard


@pytest.fixture
def many(spark, monkeypatch):
    """Treats tables of more than 50 rows as too large to broadcast."""
    monkeypatch.setattr(reporting, "MANY_ROWS", 50)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


@pytest.mark.parametrize("job", [dashboard.join_orders_customers, dashboard.approx_weekly_customers, audits.audit_orphan_orders])
def test_orders_are_not_sorted_to_meet_their_customers(spark, small_dir, many, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "SortMergeJoin" not in plan
