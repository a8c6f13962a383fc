"""The streaming ingest on three small hand-built export files, with a restart."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from larder.streaming import order_stream

COLUMNS = "src_line bigint, id string, customer_id string, total_amount string, created_at string, " \
          "status string, courier_note string"

# Made-up export lines: (file, line, id, customer, amount, created_at).
FILES = {
    "orders_20240101_00.csv": [(2, "1", "7", "10", "2024-01-01 10:00:00"),
                               (3, "2", "7", "-4", "2024-01-01 11:00:00"),     # negative: dropped
                               (4, None, "8", "5", "2024-01-01")],
    "orders_20240102_00.csv": [(2, "1", "7", "99", "2024-01-01 10:00:00"),     # later line of a kept id
                               (3, "2", "7", "40", "2024-01-02 09:00:00"),     # first valid line of id 2
                               (4, "3", None, "8", "2024-01-02 09:00:00"),     # no customer: dropped
                               (5, None, "9", "6", "2024-01-02")],             # null id already kept
    "orders_20240301_00.csv": [(2, "4", "7", "20", "2024-01-07 12:00:00")],    # 54 days late, a Sunday
}


def _land(spark, landing, names, stamp0):
    for i, name in enumerate(names):
        rows = [(line, oid, cust, amt, ts, "delivered", None) for line, oid, cust, amt, ts in FILES[name]]
        folder = os.path.join(landing, f"src_file={name}")
        spark.createDataFrame(rows, COLUMNS).coalesce(1).write.parquet(folder)
        for part in os.listdir(folder):
            if part.endswith(".parquet"):
                os.utime(os.path.join(folder, part), (stamp0 + i, stamp0 + i))


def test_ingest_resumes_and_weekly_counts_late_lines(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    orders = os.path.join(scratch_dir, "orders")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    names = sorted(FILES)
    _land(spark, landing, names[:1], 1_000)
    order_stream.start_order_ingest(spark, landing, orders, checkpoint, files_per_trigger=1).awaitTermination()
    _land(spark, landing, names[1:], 2_000)
    order_stream.start_order_ingest(spark, landing, orders, checkpoint, files_per_trigger=1).awaitTermination()
    got = sorted((r.order_id or 0, r.total_amount, r.order_date) for r in order_stream.read_orders(spark, orders).collect())
    assert got == [(0, Decimal("5.00"), dt.date(2024, 1, 1)), (1, Decimal("10.00"), dt.date(2024, 1, 1)),
                   (2, Decimal("40.00"), dt.date(2024, 1, 2)), (4, Decimal("20.00"), dt.date(2024, 1, 7))]
    weekly_dir = os.path.join(scratch_dir, "weekly")
    order_stream.start_weekly_revenue(spark, orders, weekly_dir, os.path.join(scratch_dir, "ck-weekly")).awaitTermination()
    weekly = sorted(tuple(r) for r in order_stream.WeeklyChangelog(spark, weekly_dir).current().collect())
    assert weekly == [(dt.date(2024, 1, 7), Decimal("75.00"), 4)]


def test_first_line_follows_file_names_not_modification_times(spark, scratch_dir):
    landing, orders = (os.path.join(scratch_dir, name) for name in ("landing", "orders"))
    for i, name in enumerate(sorted(FILES)):
        _land(spark, landing, [name], 9_000 - i)
    order_stream.start_order_ingest(spark, landing, orders, os.path.join(scratch_dir, "checkpoint")).awaitTermination()
    got = {r.order_id: r.total_amount for r in order_stream.read_orders(spark, orders).collect()}
    assert got == {None: Decimal("5.00"), 1: Decimal("10.00"), 2: Decimal("40.00"), 4: Decimal("20.00")}


def test_a_repeated_batch_adds_nothing(spark, scratch_dir):
    """As after a stop between writing a batch's rows and recording its end."""
    landing, orders = (os.path.join(scratch_dir, name) for name in ("landing", "orders"))
    _land(spark, landing, sorted(FILES), 1_000)
    for attempt in ("first", "second"):
        order_stream.start_order_ingest(spark, landing, orders, os.path.join(scratch_dir, attempt)).awaitTermination()
    assert order_stream.read_orders(spark, orders).count() == 4
