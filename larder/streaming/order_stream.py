"""Incremental ingest of the daily order export files, and weekly revenue kept
up to date as they arrive.

Ingest (``start_order_ingest``): every micro-batch takes the export files that have landed since the last one. Lines
are parsed as in the batch ingest; lines with a negative or null amount or
without a customer id are dropped. Per order id the batch's first surviving line in
file order is kept, unless the orders table has the id already (null ids count as one id), so
later lines of a kept id - late corrections included - are ignored. The orders table itself is the memory of kept ids. That also
makes a repeated batch harmless: what it had written before it was interrupted is not written again.

Weekly revenue (``start_weekly_revenue``): the kept rows are read back as a
stream and summed per Monday-to-Sunday week. The state is one row per week, so it
is kept for good: a line counts in the week the order was placed however late it
comes, and whatever later dates came before it. Updated weeks are appended per micro-batch to a
changelog; a reader takes each week's latest value.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.functions.calendar import week_ending_sunday
from larder.operators.cleaning import keep_first_per_key, typed_order_rows
from larder.schemas import MONEY_SUM

EXPORT_SCHEMA = ("src_line bigint, id string, customer_id string, total_amount string, "
                 "created_at string, status string, courier_note string, src_file string")
KEPT_SCHEMA = ("order_id bigint, total_amount decimal(18,2), order_date date, customer_id bigint, "
               "src_file string, src_line bigint")
# Restored or copied files keep old modification times and must still be read.
ANY_AGE = "36500d"


def export_file_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Lines of the export files landing in ``landing_dir``.

    Each export file lands in its own folder ``src_file=<name>``, so the file
    name comes back as a column. Without ``files_per_trigger`` a batch takes all files that have landed, whose order is then
    that of their names. With it, batches take the files in the order of their modification times.
    """
    reader = spark.readStream.schema(EXPORT_SCHEMA).option("maxFileAge", ANY_AGE)
    if files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger).option("latestFirst", False)
    return reader.parquet(landing_dir)


def first_valid_lines(lines: DataFrame) -> DataFrame:
    """Per order id the first line, in file order, with a customer and an amount of at least 0."""
    valid = typed_order_rows(lines).where("total_amount >= 0 and customer_id is not null")
    return keep_first_per_key(valid, "order_id").select(
        "order_id", "total_amount", F.to_date("created_at").alias("order_date"), "customer_id", "src_file", "src_line")


def append_new_orders(orders_dir: str, lines: DataFrame) -> None:
    """Add the first valid line of every order id that the orders table doesn't have yet."""
    known = lines.sparkSession.read.schema(KEPT_SCHEMA).parquet(orders_dir).select(F.col("order_id").alias("known_id"))
    new = first_valid_lines(lines).join(known, F.col("order_id").eqNullSafe(F.col("known_id")), "left_anti")
    new.write.mode("append").parquet(orders_dir)


def start_order_ingest(spark: SparkSession, landing_dir: str, orders_dir: str, checkpoint_dir: str,
                       files_per_trigger: int | None = None, available_now: bool = True):
    """Start the ingest stream; kept rows are appended to ``orders_dir``, a Parquet table that only this stream writes."""
    spark.createDataFrame([], KEPT_SCHEMA).write.mode("ignore").parquet(orders_dir)
    writer = (export_file_stream(spark, landing_dir, files_per_trigger).writeStream
              .option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda lines, _: append_new_orders(orders_dir, lines)))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_orders(spark: SparkSession, orders_dir: str) -> DataFrame:
    """The orders table the ingest stream has written so far."""
    return spark.read.schema(KEPT_SCHEMA).parquet(orders_dir).select(
        "order_id", "total_amount", "order_date", "customer_id")


def weekly_totals(kept: DataFrame) -> DataFrame:
    """Revenue and orders per Monday-to-Sunday week of order_date, for streams and batches."""
    return (kept.where(F.col("order_date").isNotNull())
            .groupBy(week_ending_sunday("order_date").alias("week_end"))
            .agg(F.sum("total_amount").alias("revenue"), F.count(F.lit(1)).alias("orders")))


class WeeklyChangelog:
    """Per-batch week totals with a commit record per batch, so a replayed batch is skipped."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def is_committed(self, batch_id: int) -> bool:
        try:
            rows = self.spark.read.schema("batch bigint, location string").json(f"{self.root}/_commits/*")
            return not rows.where(F.col("batch") == batch_id).isEmpty()
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return False
            raise

    def write_batch(self, updates: DataFrame, batch_id: int) -> None:
        if self.is_committed(batch_id):
            return
        attempt = f"{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        location = f"{self.root}/data/{attempt}"
        out = updates.select(F.col("week_end"),
                             F.col("revenue").cast(MONEY_SUM).alias("revenue"),
                             F.col("orders").cast("bigint").alias("orders"),
                             F.lit(batch_id).cast("bigint").alias("batch"))
        out.write.mode("errorifexists").parquet(location)
        record = self.spark.createDataFrame([(batch_id, location)], "batch bigint, location string")
        record.coalesce(1).write.mode("errorifexists").json(f"{self.root}/_commits/{attempt}")

    def current(self) -> DataFrame:
        """Latest committed value of every week."""
        try:
            commits = self.spark.read.schema("batch bigint, location string").json(f"{self.root}/_commits/*")
            locations = [r["location"] for r in commits.groupBy("batch").agg(F.min("location").alias("location"))
                         .collect()]
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                locations = []
            else:
                raise
        schema = "week_end date, revenue decimal(28,2), orders bigint, batch bigint"
        if not locations:
            return self.spark.createDataFrame([], schema).drop("batch")
        rows = self.spark.read.schema(schema).parquet(*locations)
        latest = rows.groupBy("week_end").agg(F.max_by(F.struct("revenue", "orders"), "batch").alias("v"))
        return latest.select("week_end", F.col("v.revenue").alias("revenue"), F.col("v.orders").alias("orders"))


def start_weekly_revenue(spark: SparkSession, orders_dir: str, weekly_dir: str, checkpoint_dir: str,
                         available_now: bool = True):
    """Start the weekly-revenue stream over the kept rows in ``orders_dir``."""
    kept = spark.readStream.schema(KEPT_SCHEMA).option("maxFileAge", ANY_AGE).parquet(orders_dir)
    sink = WeeklyChangelog(spark, weekly_dir)
    writer = (weekly_totals(kept).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint_dir).foreachBatch(sink.write_batch))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()
