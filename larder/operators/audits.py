"""Data audits: the checks the declared keys and types would have made,
null profiles and row counts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.functions.parsing import is_missing


def _union(frames):
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_customer_lines(export: DataFrame) -> DataFrame:
    """Order export lines whose customer id is null or a missing-value token."""
    return export.where(is_missing("customer_id")).select("src_file", "src_line", "id", "customer_id")


def nonpositive_amounts(orders: DataFrame) -> DataFrame:
    """Orders with an amount of zero or below (null amounts are not listed)."""
    return orders.where(F.col("total_amount") <= 0)


def orphan_rows(child: DataFrame, parent: DataFrame, key: str = "customer_id") -> DataFrame:
    """Child rows whose non-null key has no parent row."""
    return (child.where(F.col(key).isNotNull())
            .join(parent.select(key), on=key, how="left_anti")
            .select(*child.columns))


def duplicate_order_ids(typed_orders: DataFrame) -> DataFrame:
    """Order ids on more than one line, and the null id if any line lacks one."""
    version = F.struct("customer_id", "total_amount", "created_at")
    per_id = typed_orders.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct(version).alias("versions"),
        F.min(F.struct("src_file", "src_line")).alias("_first"))
    return (per_id.where((F.col("lines") > 1) | F.col("order_id").isNull())
            .select("order_id", "lines", "versions",
                    F.col("_first.src_file").alias("first_file"),
                    F.col("_first.src_line").alias("first_line")))


def duplicate_customer_ids(typed_customers: DataFrame) -> DataFrame:
    """Customer ids on more than one line (and the null id), with their distinct names."""
    per_id = typed_customers.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.count_distinct("customer_name")
         + F.max(F.col("customer_name").isNull().cast("int"))).cast("bigint").alias("names"),
        F.min(F.struct("src_file", "src_line", "customer_name")).alias("_first"))
    return (per_id.where((F.col("lines") > 1) | F.col("customer_id").isNull())
            .select("customer_id", "lines", "names", F.col("_first.customer_name").alias("kept_name")))


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table, repeated rows and nulls included."""
    return _union([df.agg(F.count(F.lit(1)).alias("row_count"))
                   .select(F.lit(name).alias("table_name"), "row_count")
                   for name, df in tables.items()])


def null_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count per column, and rows with any null column as column '*'.

    One pass per table: every count is a conditional count in one aggregate,
    then unpivoted with ``stack``.
    """
    frames = []
    for name, df in tables.items():
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])
        aggs = [F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"n{i}") for i, c in enumerate(df.columns)]
        aggs.append(F.count(F.when(any_null, F.lit(1))).alias("n_any"))
        labels = list(df.columns) + ["*"]
        refs = [f"n{i}" for i in range(len(df.columns))] + ["n_any"]
        stack = ", ".join(f"'{lbl}', {ref}" for lbl, ref in zip(labels, refs))
        frames.append(df.agg(*aggs).selectExpr(
            f"'{name}' AS table_name", f"stack({len(labels)}, {stack}) AS (column_name, null_count)")
            .select("table_name", "column_name", F.col("null_count").cast("bigint"),
                    (F.col("null_count") > 0).alias("has_nulls")))
    return _union(frames)


def key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows breaking a primary key: null, or a value on more than one row (each such row counts)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))),
                                  F.lit(0)).cast("bigint").alias("violations"))


def schema_conformance(customers: DataFrame, orders: DataFrame, max_name: int = 255,
                       amount_digits: int = 8) -> DataFrame:
    """Values that break each declared column of customers and orders."""
    from larder.schemas import DECLARED_COLUMNS

    limit = 10 ** amount_digits
    counts = {
        ("customers", "customer_id"): key_violations(customers, "customer_id"),
        ("customers", "customer_name"): customers.agg(
            F.count(F.when(F.length("customer_name") > max_name, F.lit(1))).alias("violations")),
        ("orders", "order_id"): key_violations(orders, "order_id"),
        ("orders", "customer_id"): orphan_rows(orders, customers).agg(
            F.count(F.lit(1)).alias("violations")),
        ("orders", "total_amount"): orders.agg(
            F.count(F.when(F.abs(F.col("total_amount")) >= F.lit(limit), F.lit(1))).alias("violations")),
        ("orders", "order_date"): orders.agg(F.lit(0).cast("bigint").alias("violations")),
    }
    return _union([counts[(t, c)].select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                                         F.lit(d).alias("declared_type"),
                                         F.col("violations").cast("bigint"))
                   for t, c, d in DECLARED_COLUMNS])


def order_differences(stored: DataFrame, export: DataFrame) -> DataFrame:
    """Orders that only one of two order tables has, or that differ in customer, amount or date.

    Orders without an id are left out. ``export`` may start later than ``stored``: a stored order dated before its first
    order, or without a date, is not missed there.
    """
    def side(orders: DataFrame, name: str) -> DataFrame:
        return orders.where("order_id is not null").select(
            "order_id", F.col("customer_id").alias(f"{name}_customer_id"), F.col("total_amount").alias(f"{name}_amount"),
            F.col("order_date").alias(f"{name}_date"), F.lit(True).alias(f"in_{name}"))

    export = side(export, "export").checkpoint()
    start = export.agg(F.min("export_date")).first()[0]
    same = F.lit(True)
    for column in ("customer_id", "amount", "date"):
        same = same & F.col(f"stored_{column}").eqNullSafe(F.col(f"export_{column}"))
    finding = (F.when(F.col("in_stored").isNull(), "missing_in_store")
               .when(F.col("in_export").isNull(), F.when(F.col("stored_date") >= F.lit(start).cast("date"), "missing_in_export"))
               .when(~same, "different"))
    return (side(stored, "stored").join(export, "order_id", "full").withColumn("finding", finding)
            .where("finding is not null")
            .select("order_id", "finding", "stored_customer_id", "export_customer_id", "stored_amount", "export_amount",
                    "stored_date", "export_date"))
