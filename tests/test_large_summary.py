"""The headline numbers of a large table equal those of a small one. All rows are made up."""

from __future__ import annotations

import pytest

from larder.operators import reporting

ROWS = [(1, 5, 1), (1, 5, 1), (2, None, 1), (None, 7, 2), (3, 1, 3), (4, 1, 3), (3, 2, None)]


@pytest.mark.parametrize("rows", [ROWS, []])
def test_large_summary_counts_repeated_and_missing_ids_alike(spark, monkeypatch, rows):
    orders = spark.createDataFrame(rows, "order_id long, total_amount int, customer_id long")
    orders = orders.withColumn("total_amount", orders.total_amount.cast("decimal(18,2)"))
    monkeypatch.setattr(reporting, "MANY_ROWS", 2)
    large = reporting.summary_of_many(orders, 7)
    assert large.dtypes == reporting.summary_metrics(orders).dtypes
    assert large.collect() == reporting.summary_metrics(orders).collect()
    assert "hashpartitioning(order_id" in large._jdf.queryExecution().executedPlan().toString()
