"""The per-customer feature table and its IQR outlier filter.

The table counts, per customer, the distinct (customer, amount) pairs whose
amount lies inside global IQR fences, sums their amounts, and labels
customers with more than one such pair as repeat customers. Every stored
customer gets a row; orphan orders shape the fences but give no row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.operators.quantiles import approx_quantiles, exact_quantiles
from larder.schemas import MONEY_SUM


# Quartiles lie at quarters between two cent amounts, so exact fences have at most five decimals.
FENCE_DIGITS = 6


@dataclass(frozen=True)
class Fences:
    q1: float | None
    q3: float | None

    @property
    def iqr(self):
        return None if self.q1 is None else self.q3 - self.q1

    @property
    def lower(self):
        return None if self.q1 is None else round(self.q1 - 1.5 * self.iqr, FENCE_DIGITS)

    @property
    def upper(self):
        return None if self.q1 is None else round(self.q3 + 1.5 * self.iqr, FENCE_DIGITS)

    def as_row(self):
        return (self.q1, self.q3, self.iqr, self.lower, self.upper)


FENCES_SCHEMA = "q1 double, q3 double, iqr double, lower_fence double, upper_fence double"


def distinct_customer_amounts(orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, total_amount) pairs; null amounts form a pair like any value."""
    return orders.select("customer_id", "total_amount").distinct()


def iqr_fences(df: DataFrame, column: str = "total_amount", exact: bool = True) -> Fences:
    """Quartiles of the non-null values and fences 1.5 IQR beyond them."""
    q1, q3 = (exact_quantiles if exact else approx_quantiles)(df, column, (0.25, 0.75))
    return Fences(q1, q3)


def fences_frame(spark, fences: Fences) -> DataFrame:
    return spark.createDataFrame([fences.as_row()], FENCES_SCHEMA)


def remove_outliers(df: DataFrame, fences: Fences, column: str = "total_amount") -> DataFrame:
    """Rows whose value lies inside the fences, both ends inclusive; nulls drop out."""
    if fences.q1 is None:
        return df.where(F.lit(False))
    c = F.col(column).cast("double")
    return df.where(c.isNotNull() & (c >= F.lit(fences.lower)) & (c <= F.lit(fences.upper)))


def customer_totals(orders: DataFrame) -> DataFrame:
    """Row count and revenue (sum of non-null amounts, 0 if none) per customer id."""
    return orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"))


def feature_table(customers: DataFrame, kept: DataFrame, repeat_threshold: int = 1) -> DataFrame:
    """Every distinct customer row left-joined to the totals of its kept orders.

    Totals are aggregated before the join, so the join sees one row per
    customer on both sides and the hot customer costs nothing extra.
    """
    totals = customer_totals(kept)
    base = customers.select("customer_id", "customer_name").distinct()
    joined = base.join(totals, on="customer_id", how="left")
    orders = F.coalesce(F.col("total_orders"), F.lit(0)).cast("int")
    return joined.select(
        "customer_id", "customer_name",
        orders.alias("total_orders"),
        F.coalesce(F.col("total_revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        (orders > F.lit(repeat_threshold)).cast("int").alias("repeat_customer"))


@dataclass
class FeatureRun:
    """The feature table and what the job reports about it (counts on demand)."""
    table: DataFrame
    fences: Fences
    rows: DataFrame
    kept: DataFrame

    @property
    def rows_before(self) -> int:
        return self.rows.count()

    @property
    def rows_kept(self) -> int:
        return self.kept.count()

    @property
    def removed(self) -> int:
        return self.rows_before - self.rows_kept


def build_customer_features(customers: DataFrame, orders: DataFrame, dedupe_amounts: bool = True,
                            exact: bool = True) -> FeatureRun:
    """The feature job's plan.

    With ``dedupe_amounts`` (the shop's behaviour) orders are first collapsed
    to distinct (customer, amount) pairs, so equal amounts of one customer
    count once; without it every order row counts. The fences are computed
    once over all rows or pairs, orphan customers included.
    """
    if dedupe_amounts:
        # The distinct pairs feed both the fences and the filter: materialise them once.
        rows = distinct_customer_amounts(orders).checkpoint(eager=True)
    else:
        rows = orders.select("customer_id", "total_amount")
    fences = iqr_fences(rows, "total_amount", exact=exact)
    kept = remove_outliers(rows, fences)
    return FeatureRun(feature_table(customers, kept), fences, rows, kept)


def feature_checks(features: DataFrame) -> DataFrame:
    """Row count, customers without a counted order, repeat customers, null names, any null."""
    any_null = None
    for c in features.columns:
        cond = F.col(c).isNull()
        any_null = cond if any_null is None else (any_null | cond)
    return features.agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("total_orders") == 0, F.lit(1))).alias("zero_order_customers"),
        F.count(F.when(F.col("repeat_customer") == 1, F.lit(1))).alias("repeat_customers"),
        F.count(F.when(F.col("customer_name").isNull(), F.lit(1))).alias("null_names"),
        F.coalesce(F.max(any_null.cast("int")) == 1, F.lit(False)).alias("has_nulls"))


def changed_features(before: DataFrame, after: DataFrame) -> DataFrame:
    """Customers of ``after`` that ``before`` lacks, or whose name, orders or revenue differ there, with both versions' features."""
    values = ["total_orders", "total_revenue", "repeat_customer"]
    old = before.select("customer_id", F.col("customer_name").alias("_old_name"), F.lit(True).alias("_known"),
                        *(F.col(name).alias(f"old_{name}") for name in values))
    new = after.select("customer_id", "customer_name", *(F.col(name).alias(f"new_{name}") for name in values))
    same = (F.col("_known") & F.col("customer_name").eqNullSafe(F.col("_old_name"))
            & (F.col("new_total_orders") == F.col("old_total_orders")) & (F.col("new_total_revenue") == F.col("old_total_revenue")))
    return (new.join(old, "customer_id", "left").where(~F.coalesce(same, F.lit(False)))
            .select("customer_id", "customer_name", *(f"{version}_{name}" for name in values for version in ("old", "new"))))
