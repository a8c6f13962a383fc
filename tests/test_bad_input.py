"""Values that do not parse, export files with differing headers, late data and racing writers. All rows are made up."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.functions.parsing import parse_decimal_text, parse_integer_text
from larder.operators import cleaning
from larder.sources.csv import read_export_csv
from larder.sources.store import TableStore
from larder.streaming import order_stream

LINE = "src_file string, src_line long, id string, customer_id string, total_amount string, created_at string"


@pytest.mark.parametrize("bad", [("x9", None, "5", "2024-01-01"), ("1", "7", "-5", "garbage")])
def test_a_bad_value_on_a_dropped_line_fails_the_ingest(spark, bad):
    lines = spark.createDataFrame([("a", 2, "1", "7", "-1", "2024-01-01"), ("a", 3, *bad)], LINE)
    with pytest.raises(Exception, match="cannot parse"):
        cleaning.ingest_orders(cleaning.typed_order_rows(lines)).collect()


def test_integers_and_decimals_are_read_strictly(spark):
    def read(text, parse):
        return spark.createDataFrame([(text,)], "v string").select(parse("v").alias("v")).first().v
    assert read("12.500", parse_decimal_text) == Decimal("12.50")
    for ansi in ("true", "false"):
        spark.conf.set("spark.sql.ansi.enabled", ansi)
        try:
            for text, parse in (("12\n", parse_integer_text), ("9" * 30, parse_integer_text), ("1.239", parse_decimal_text)):
                with pytest.raises(Exception, match="cannot parse"):
                    read(text, parse)
        finally:
            spark.conf.unset("spark.sql.ansi.enabled")


def test_files_with_another_header_fail(spark, scratch_dir):
    for name, text in (("a.csv", "customer_id,name\n4,Di\n"), ("b.csv", "name,customer_id\nEd,5\n")):
        with open(os.path.join(scratch_dir, name), "w") as file:
            file.write(text)
    with pytest.raises(Exception):
        read_export_csv(spark, scratch_dir, ["customer_id", "name"]).collect()


def test_the_last_commit_wins(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    early = store.stage(spark.range(1), "t")
    store.write(spark.range(2), "t")
    store.commit(early)
    assert store.read("t").count() == 1


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Berlin"])
def test_weekly_stream_counts_lines_after_a_future_date_and_old_files(spark, scratch_dir, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        orders, weekly, state = (os.path.join(scratch_dir, name) for name in ("orders", "weekly", "state"))
        for i, (day, amount) in enumerate([("2024-01-01", 5), ("2025-06-01", 7), ("2024-01-07", 11)]):
            row = spark.createDataFrame([(i, amount, day)], "order_id long, total_amount int, day string").select(
                "order_id", F.col("total_amount").cast("decimal(18,2)"), F.to_date("day").alias("order_date"),
                F.lit(1).cast("long").alias("customer_id"), F.lit("f").alias("src_file"), F.lit(2).cast("long").alias("src_line"))
            row.coalesce(1).write.mode("append").parquet(orders)
            if i == 2:
                newest = max((os.path.join(orders, f) for f in os.listdir(orders) if f.endswith(".parquet")), key=os.path.getmtime)
                os.utime(newest, (1_000_000, 1_000_000))
            order_stream.start_weekly_revenue(spark, orders, weekly, state).awaitTermination()
        found = {row.week_end: row.revenue for row in order_stream.WeeklyChangelog(spark, weekly).current().collect()}
        assert found == {dt.date(2024, 1, 7): Decimal("16.00"), dt.date(2025, 6, 1): Decimal("7.00")}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
