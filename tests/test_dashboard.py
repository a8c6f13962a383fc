"""Dashboard jobs against their expected SQL, plus the hand-checked edge cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators import reporting
from larder.plans import dashboard, expected_sql
from larder.sources.store import TableStore
from larder.sources.tables import stored_customers, stored_orders
from tests.oracle import assert_matches_sql

JOBS = [
    "join_orders_customers", "dashboard_filtered_orders", "dashboard_filter_bounds",
    "dashboard_summary", "dashboard_top_customers", "dashboard_weekly_revenue",
    "orders_per_customer", "revenue_by_customer", "top_customers_all_time", "weekly_revenue_all_time", "summary_all_time",
    "dashboard_saved_views", "customer_first_order_cohorts", "customer_value_scores",
]


@pytest.mark.parametrize("name", JOBS)
def test_matches_sql(spark, mid_dir, odd_dir, name):
    for tables_dir in (mid_dir, odd_dir):
        df = getattr(dashboard, name)(spark, tables_dir)
        assert_matches_sql(df, tables_dir, expected_sql(name))


ORDER_SCHEMA = "order_id bigint, total_amount decimal(18,2), order_date date, customer_id bigint, customer_name string"


def _orders(spark, rows):
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def test_weeks_end_on_sunday_and_gaps_are_zero(spark):
    d = dt.date
    rows = [(10, Decimal("100"), d(2024, 1, 7), 1, "a"),     # a Sunday: its own week
            (11, Decimal("100"), d(2024, 1, 8), 1, "a"),     # Monday: next week
            (12, Decimal("5"), d(2024, 1, 28), 2, "b")]      # two empty weeks between
    got = reporting.weekly_revenue(_orders(spark, rows)).orderBy("week_end").collect()
    assert [(r.week_end, r.revenue) for r in got] == [
        (d(2024, 1, 7), Decimal("100.00")), (d(2024, 1, 14), Decimal("100.00")),
        (d(2024, 1, 21), Decimal("0.00")), (d(2024, 1, 28), Decimal("5.00"))]


def test_top_customers_ties_go_to_lower_id(spark):
    rows = [(i, Decimal("10"), dt.date(2024, 1, 1), 20 - i, "x") for i in range(12)]
    rows.append((99, Decimal("10"), dt.date(2024, 1, 1), 8, "x"))   # customer 8 has 20
    got = reporting.top_customers(_orders(spark, rows), 10).orderBy("rank").collect()
    assert [r.customer_id for r in got] == [8, 9, 10, 11, 12, 13, 14, 15, 16, 17]
    assert [r.rank for r in got] == list(range(1, 11))


def test_empty_filter_gives_zero_summary_and_no_weeks(spark):
    rows = [(1, Decimal("5"), dt.date(2024, 1, 1), 1, "a")]
    df = reporting.filter_orders(_orders(spark, rows), min_amount=1000)
    summary = reporting.summary_metrics(df).collect()
    assert [tuple(r) for r in summary] == [(Decimal("0.00"), 0, 0)]
    assert reporting.weekly_revenue(df).count() == 0
    assert reporting.top_customers(df).count() == 0


def test_reversed_range_raises(spark):
    df = _orders(spark, [(1, Decimal("5"), dt.date(2024, 1, 1), 1, "a")])
    with pytest.raises(ValueError):
        reporting.filter_orders(df, dt.date(2024, 2, 1), dt.date(2024, 1, 1))


def test_missing_column_raises(spark):
    df = _orders(spark, [(1, Decimal("5"), dt.date(2024, 1, 1), 1, "a")]).drop("order_id")
    with pytest.raises(ValueError):
        reporting.filter_orders(df)


def test_min_orders_counts_after_amount_filter(spark):
    d = dt.date(2024, 1, 2)
    rows = [(1, Decimal("500"), d, 1, "a"), (2, Decimal("5"), d, 1, "a"),
            (3, Decimal("500"), d, 2, "b"), (4, Decimal("600"), d, 2, "b"),
            (5, None, d, 2, "b"), (6, Decimal("700"), None, 2, "b")]
    got = reporting.filter_orders(_orders(spark, rows), min_amount=100, min_orders=2)
    assert sorted(r.order_id for r in got.collect()) == [3, 4]


def test_weekly_sums_to_summary(spark, mid_dir):
    weekly = dashboard.weekly_revenue_all_time(spark, mid_dir).agg(F.sum("revenue")).first()[0]
    total = dashboard.summary_all_time(spark, mid_dir).first().total_revenue
    assert weekly == total


def test_approx_weekly_customers_within_five_percent(spark, mid_dir):
    approx = dashboard.approx_weekly_customers(spark, mid_dir)
    exact = (dashboard.joined_orders(spark, mid_dir).where(F.col("order_date").isNotNull())
             .groupBy(F.date_add("order_date", (F.lit(8) - F.dayofweek("order_date")) % 7).alias("week_end"))
             .agg(F.count_distinct("customer_id").alias("exact")))
    rows = approx.join(exact, "week_end", "full").collect()
    assert rows
    for r in rows:
        assert abs(r.customers - r.exact) <= 0.05 * r.exact


def test_dashboard_datasets_agree(spark, mid_dir):
    df = dashboard.dashboard_datasets(spark, mid_dir)
    total = df.where("dataset = 'summary' AND measure = 'total_revenue'").first().value
    weekly = df.where("dataset = 'weekly_revenue'").agg(F.sum("value")).first()[0]
    rows = df.where("dataset = 'filtered_orders'").agg(F.sum("value")).first()[0]
    assert total == weekly == rows
    assert df.where("dataset = 'top_customers'").count() <= 10


def test_filter_bounds_on_no_matching_rows(spark):
    d = dt.date
    rows = [(1, Decimal("5"), d(2022, 5, 1), 1, "a"), (2, None, None, 2, "b")]
    got = reporting.filter_bounds(_orders(spark, rows), d(2023, 1, 1), d(2023, 12, 31), 1000).first()
    assert (got.min_date, got.max_date, got.max_amount, got.max_orders) == (d(2022, 5, 1), d(2022, 5, 1), 0, 0)
    inside = reporting.filter_bounds(_orders(spark, rows), d(2022, 1, 1), d(2022, 12, 31), 1).first()
    assert (inside.max_amount, inside.max_orders) == (5, 1)


def test_saved_view_writes_its_tables_and_rejects_reversed_dates(spark, small_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    orders, customers = stored_orders(spark, small_dir), stored_customers(spark, small_dir)
    line = dashboard.save_view(store, "large", orders, customers, min_amount=5000)
    assert store.read("view_large_orders").agg(F.min("total_amount") >= 5000).first()[0]
    assert store.read("view_large_top_customers").count() == 10
    assert store.read("view_large_weekly_revenue").agg(F.sum("revenue")).first()[0] == line[5]
    with pytest.raises(ValueError, match="after end date"):
        dashboard.save_view(store, "reversed", orders, customers, dt.date(2023, 2, 1), dt.date(2023, 1, 1))


def test_saved_views_share_one_pass_for_their_limits(spark, small_dir, scratch_dir, monkeypatch):
    passes, counted = [], reporting.bounds_per_customer
    monkeypatch.setattr(reporting, "bounds_per_customer", lambda *args: passes.append(1) or counted(*args))
    assert dashboard.dashboard_saved_views(spark, small_dir, TableStore(spark, scratch_dir)).count() == len(dashboard.SAVED_VIEWS)
    assert len(passes) == 1
