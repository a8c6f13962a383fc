"""Merging a few orders into a large table, and headline numbers that follow the changes."""

from __future__ import annotations

from larder import schemas
from larder.operators import reporting
from larder.sources.key_filter import KeyFilter
from larder.sources.store import TableStore


def orders_of(spark, rows):
    return schemas.conform(spark.createDataFrame(rows, "order_id long, total_amount string, order_date string, customer_id long"),
                           schemas.ORDERS)


def test_filter_passes_every_key_and_few_other_rows(spark):
    rows = spark.range(100_000).selectExpr("id * 7919 as order_id")
    found = KeyFilter.of(rows.where("order_id % 20 = 0"), "order_id", 5_000)
    assert found.passing(rows).where("order_id % 20 = 0").count() == 5_000
    assert found.passing(rows).count() < 8_000
    assert found.passing(rows).count() + found.others(rows).count() == 100_000


def test_merged_orders_are_found_without_shuffling_the_table(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    stored = spark.range(50_000).selectExpr("id as order_id", "'5' as total_amount",
                                            "cast(date_add(date'2024-01-01', cast(id % 90 as int)) as string) as order_date", "id % 100 as customer_id")
    store.write_by_month(schemas.conform(stored, schemas.ORDERS), "orders", schemas.ORDERS, "order_date")
    merge = store.merge_by_month(orders_of(spark, [(7, "6", "2024-02-01", 1), (60_000, "1", "2024-02-02", 1)]),
                                 "orders", schemas.ORDERS, "order_id", "order_date")
    assert (merge.added, merge.replaced) == (1, 1)
    for version in (merge.touched_before, merge.touched_after):
        assert "Exchange hashpartitioning" not in version._jdf.queryExecution().executedPlan().toString()
        assert version.count() < 1_000


def test_summary_follows_changes(spark, scratch_dir):
    """Customer 2 is listed twice, customer 9 is unknown, and order ids repeat or are missing."""
    store = TableStore(spark, scratch_dir)
    customers = spark.createDataFrame([(1, "a"), (2, "b"), (2, "b"), (3, "c"), (None, "d")], "customer_id long, customer_name string")

    def keep(counts):
        store.write(counts, "counts")
        return store.read("counts")

    first = [(10, "5", "2024-01-01", 1), (10, "5", "2024-01-01", 2), (11, "7", "2024-01-02", 9), (12, None, "2024-01-02", 3),
             (None, "2", "2024-01-03", 2), (13, "1", None, 3), (14, "8", "2024-01-05", 1)]
    gone, new = first[:3], [(10, "4", "2024-02-01", 9), (11, "3", "2024-02-01", 3), (15, "-2", "2024-02-01", 3)]
    summary = reporting.RunningSummary.of_no_orders(customers)
    for before, after, table in [(None, first, first), (gone, new, first[3:] + new), (first[4:5], [(None, "2", "2024-01-03", 3)],
                                 first[3:4] + first[5:] + new + [(None, "2", "2024-01-03", 3)])]:
        summary = summary.changed(before and orders_of(spark, before), orders_of(spark, after), keep)
        view = reporting.default_view(reporting.join_orders_customers(orders_of(spark, table), customers))
        assert (summary.total_revenue, summary.unique_customers, summary.total_orders) == tuple(reporting.summary_metrics(view).first())
