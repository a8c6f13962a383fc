"""Ingest and audit jobs against their expected SQL, plus hand-checked CSV cases."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from larder.operators import cleaning, reporting
from larder.operators import features as feat
from larder.plans import audits, ingest
from larder.sources.csv import read_export_csv
from larder.sources.store import TableStore

JOBS = [
    (ingest, "typed_order_rows"), (ingest, "typed_customer_rows"), (ingest, "ingest_order_file"),
    (ingest, "ingest_customer_file"), (ingest, "drop_negative_amounts"), (ingest, "dedupe_orders_keep_first"),
    (ingest, "ingest_cleaning_report"), (ingest, "etl_run"), (ingest, "upsert_customers_from_file"),
    (ingest, "upsert_orders_from_file"), (ingest, "ingest_then_customer_features"),
    (ingest, "order_load_with_quarantine"), (ingest, "order_version_history"),
    (audits, "audit_null_customer"), (audits, "audit_nonpositive_amount"), (audits, "audit_orphan_orders"),
    (audits, "audit_duplicate_order_ids"), (audits, "audit_duplicate_customer_ids"), (audits, "row_counts"),
    (audits, "null_profile"), (audits, "schema_conformance"),
]


CUSTOMERS_CSV = '''customer_id,name,extra
1,Ann,x
2,Bo ,x
2,Bo Again,x
3,,x
,No Id,x
4,"O'Neil, ""Di""",x
'''

# Columns deliberately not in table order.
ORDERS_CSV = '''id,extra,total_amount,created_at,customer_id
10,x,100,2024-01-01 09:00:00,1
11,x,100,2024-01-07 23:59:59,1
12,x,-5,2024-01-08 10:00:00,2
12,x,200,2024-01-08 11:00:00,2
12,x,999,2024-01-08 12:00:00,2
13,x,0,2024-01-22 08:00:00,2
14,x,,2024-01-23 08:00:00,3
15,x,50,2024-01-24 08:00:00,
16,x,150,2024-01-25 08:00:00,99
17,x,10000,2024-01-28 08:00:00,3
'''


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)
    return folder


def _hand_tables(spark, scratch_dir, orders_text=ORDERS_CSV):
    cpath = _write(os.path.join(scratch_dir, "customers"), "customers.csv", CUSTOMERS_CSV)
    opath = _write(os.path.join(scratch_dir, "orders"), "order.csv", orders_text)
    customers = cleaning.ingest_customers(cleaning.typed_customer_rows(
        read_export_csv(spark, cpath, ["customer_id", "name"])))
    orders = cleaning.ingest_orders(cleaning.typed_order_rows(
        read_export_csv(spark, opath, ["id", "customer_id", "total_amount", "created_at"])))
    return customers, orders


def test_hand_checked_ingest(spark, scratch_dir):
    customers, orders = _hand_tables(spark, scratch_dir)
    assert sorted(tuple(r) for r in customers.collect()) == [
        (1, "Ann"), (2, "Bo "), (3, None), (4, 'O\'Neil, "Di"')]
    got = {r.order_id: r.total_amount for r in orders.collect()}
    assert got == {10: Decimal("100.00"), 11: Decimal("100.00"), 12: Decimal("200.00"),
                   13: Decimal("0.00"), 16: Decimal("150.00"), 17: Decimal("10000.00")}
    joined = reporting.join_orders_customers(orders, customers)
    summary = reporting.summary_metrics(joined).first()
    assert (summary.total_revenue, summary.unique_customers, summary.total_orders) == (Decimal("10400.00"), 3, 5)
    top = [(r.customer_id, int(r.revenue)) for r in reporting.top_customers(joined).orderBy("rank").collect()]
    assert top == [(3, 10000), (1, 200), (2, 200)]
    weekly = [(str(r.week_end), int(r.revenue)) for r in reporting.weekly_revenue(joined).orderBy("week_end").collect()]
    assert weekly == [("2024-01-07", 200), ("2024-01-14", 200), ("2024-01-21", 0), ("2024-01-28", 10000)]
    run = feat.build_customer_features(customers, orders)
    assert (run.fences.lower, run.fences.upper) == (-50.0, 350.0)


def test_null_amount_kept_without_negatives(spark, scratch_dir):
    no_negative = ORDERS_CSV.replace("12,x,-5,2024-01-08 10:00:00,2\n", "")
    _, orders = _hand_tables(spark, scratch_dir, no_negative)
    got = {r.order_id: r.total_amount for r in orders.collect()}
    assert 14 in got and got[14] is None


def test_bad_id_fails_the_job(spark, scratch_dir):
    bad = ORDERS_CSV.replace("16,x,150", "16x,x,150")
    with pytest.raises(Exception, match="cannot parse order id"):
        _, orders = _hand_tables(spark, scratch_dir, bad)
        orders.collect()


def test_missing_column_fails(spark, scratch_dir):
    path = _write(os.path.join(scratch_dir, "c2"), "c.csv", "customer_id,extra\n1,x\n")
    with pytest.raises(ValueError):
        read_export_csv(spark, path, ["customer_id", "name"])


def test_cleaning_report_laws(spark, mid_dir):
    report = {(r.source, r.reason): r.lines for r in ingest.ingest_cleaning_report(spark, mid_dir).collect()}
    assert sum(v for (s, _), v in report.items() if s == "orders") == 28840
    assert sum(v for (s, _), v in report.items() if s == "customers") == 6180
    assert report[("orders", "kept")] == ingest.cleaned_orders(spark, mid_dir).count()


def test_etl_failure_keeps_previous_tables(spark, mid_dir, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    ingest.etl_run(spark, mid_dir, store).collect()
    before = store.current_location("orders")
    bad_dir = os.path.join(scratch_dir, "bad")
    os.makedirs(bad_dir)
    # A made-up corrupted export: one amount that is not a number.
    export = spark.read.parquet(os.path.join(mid_dir, "order_csv.parquet"))
    from pyspark.sql import functions as F
    export.withColumn("total_amount", F.when(F.col("src_line") == 5, F.lit("12,5")).otherwise(F.col("total_amount"))) \
        .write.parquet(os.path.join(bad_dir, "order_csv.parquet"))
    spark.read.parquet(os.path.join(mid_dir, "customer_csv.parquet")).write.parquet(
        os.path.join(bad_dir, "customer_csv.parquet"))
    with pytest.raises(Exception):
        ingest.etl_run(spark, bad_dir, store)
    assert store.current_location("orders") == before


def test_upsert_rerun_changes_nothing(spark, mid_dir, scratch_dir):
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    first = sorted(repr(tuple(r)) for r in ingest.upsert_orders_from_file(spark, mid_dir, store).collect())
    second = sorted(repr(tuple(r)) for r in ingest.upsert_orders_from_file(spark, mid_dir, store).collect())
    assert first == second


def test_order_csv_files_job(spark, scratch_dir):
    folder = _write(os.path.join(scratch_dir, "order_files"), "order.csv", ORDERS_CSV)
    store = TableStore(spark, os.path.join(scratch_dir, "store"))
    got = sorted(r.order_id for r in ingest.ingest_order_csv_files(spark, folder, store).collect())
    assert got == [10, 11, 12, 13, 16, 17]
    assert [f.dataType.simpleString() for f in store.read("orders").schema.fields] == [
        "bigint", "decimal(18,2)", "date", "bigint"]
