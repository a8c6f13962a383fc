"""Jobs that compare or merge the order export with the stored orders."""

from __future__ import annotations

import os

import duckdb
import pytest

from larder.plans import expected_sql, ingest
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("name", ["weekly_revenue_completeness", "reconcile_orders_with_export"])
def test_matches_sql(spark, mid_dir, odd_dir, name):
    for tables_dir in (mid_dir, odd_dir):
        assert_matches_sql(getattr(ingest, name)(spark, tables_dir), tables_dir, expected_sql(name))
