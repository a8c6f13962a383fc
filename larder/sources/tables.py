"""Readers for the shop's stored tables and raw export tables.

Every reader takes the folder that holds the tables as an argument and
selects only the columns the jobs use, so Parquet scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one whole table (``SELECT * FROM name``)."""
    return spark.read.parquet(table_path(tables_dir, name))


def stored_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored customers table: customer_id, customer_name."""
    return schemas.conform(read_table(spark, tables_dir, "shop_customers"), schemas.CUSTOMERS)


def stored_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored orders table: order_id, total_amount, order_date, customer_id."""
    return schemas.conform(read_table(spark, tables_dir, "shop_orders"), schemas.ORDERS)


def customer_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the customer export files, every value still text."""
    return read_table(spark, tables_dir, "customer_csv")


def order_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the daily order export files, every value still text."""
    return read_table(spark, tables_dir, "order_csv")


def projected(df: DataFrame, *columns: str) -> DataFrame:
    """Keep only the named columns (a projected scan)."""
    return df.select(*[F.col(c) for c in columns])
