"""Feature-table jobs: distinct pairs, IQR fences, outlier removal, the
customer_data table and its checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import features as feat
from larder.sources.store import TableStore
from larder.sources.tables import stored_customers, stored_orders


def distinct_customer_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.distinct_customer_amounts(stored_orders(spark, tables_dir))


def _pairs(spark, tables_dir):
    return feat.distinct_customer_amounts(stored_orders(spark, tables_dir))


def iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact quartiles and fences over the amounts of the distinct pairs."""
    return feat.fences_frame(spark, feat.iqr_fences(_pairs(spark, tables_dir), exact=True))


def approx_iqr_fences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based quartiles and fences for data too large to rank exactly."""
    return feat.fences_frame(spark, feat.iqr_fences(_pairs(spark, tables_dir), exact=False))


def remove_outliers_iqr(spark: SparkSession, tables_dir: str) -> DataFrame:
    pairs = _pairs(spark, tables_dir)
    return feat.remove_outliers(pairs, feat.iqr_fences(pairs, exact=True))


def customer_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain row count and revenue per customer id of the stored orders."""
    return feat.customer_totals(stored_orders(spark, tables_dir))


def build_and_store_features(spark: SparkSession, customers: DataFrame, orders: DataFrame,
                             store: TableStore | None = None, dedupe_amounts: bool = True):
    """Build the feature table and replace the customer_data table with it.

    What the job removed and counted goes to the table customer_data_report, one row. Returns the run and the
    stored table as read back.
    """
    run = feat.build_customer_features(customers, orders, dedupe_amounts=dedupe_amounts)
    store = store or TableStore.for_session(spark)
    store.write(run.table, "customer_data", schemas.CUSTOMER_DATA)
    stored = store.read("customer_data")
    fences = {"lower_fence": run.fences.lower, "upper_fence": run.fences.upper}
    report = feat.feature_checks(stored).withColumns(
        {name: F.lit(value).cast("double") for name, value in fences.items()} | {"removed_pairs": F.lit(run.removed)})
    store.write(report, "customer_data_report")
    return run, stored


def customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-customer feature table, stored as customer_data and returned."""
    _, stored = build_and_store_features(spark, stored_customers(spark, tables_dir),
                                         stored_orders(spark, tables_dir))
    return stored


def customer_features_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table counting every order, not distinct amounts (not stored)."""
    run = feat.build_customer_features(stored_customers(spark, tables_dir),
                                       stored_orders(spark, tables_dir), dedupe_amounts=False)
    return run.table


def features_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table of the stored tables, without storing it."""
    return feat.build_customer_features(stored_customers(spark, tables_dir),
                                        stored_orders(spark, tables_dir)).table


def feature_table_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return feat.feature_checks(features_frame(spark, tables_dir))


def preview_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` feature rows by customer_id."""
    return features_frame(spark, tables_dir).orderBy(F.col("customer_id").asc()).limit(n)
