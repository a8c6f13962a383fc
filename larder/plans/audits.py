"""Audit jobs over the exports and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.operators import audits, cleaning
from larder.operators.reporting import looked_up
from larder.sources.tables import customer_export, order_export, read_table, stored_customers, stored_orders


def audit_null_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.null_customer_lines(order_export(spark, tables_dir))


def audit_nonpositive_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.nonpositive_amounts(stored_orders(spark, tables_dir))


def audit_orphan_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.orphan_rows(stored_orders(spark, tables_dir), looked_up(stored_customers(spark, tables_dir)))


def audit_duplicate_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_order_ids(cleaning.typed_order_rows(order_export(spark, tables_dir)))


def audit_duplicate_customer_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.duplicate_customer_ids(cleaning.typed_customer_rows(customer_export(spark, tables_dir)))


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = ("customer_csv", "order_csv", "shop_customers", "shop_orders")
    return audits.row_counts({n: read_table(spark, tables_dir, n) for n in names})


def null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.null_profile({"shop_customers": stored_customers(spark, tables_dir),
                                "shop_orders": stored_orders(spark, tables_dir)})


def schema_conformance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.schema_conformance(stored_customers(spark, tables_dir), stored_orders(spark, tables_dir))
