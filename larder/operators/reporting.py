"""Dashboard operators: the joined order table, its filters and aggregates.

The skew to plan for: one customer holds about a tenth of all orders. Counts
per customer are therefore hash aggregates (combined map-side before the
shuffle) joined back with a semi join, never a window partitioned by
customer, which would put that customer's rows in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.functions.calendar import week_calendar, week_ending_sunday
from larder.operators.quantiles import values_at_ranks
from larder.schemas import MONEY_SUM

REQUIRED_COLUMNS = ("order_date", "total_amount", "customer_id", "order_id")
MANY_ROWS = 1_000_000


def join_orders_customers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join of orders with their customers; orders of unknown customers drop out.

    The join strategy is left to the optimizer: customers are broadcast only
    when their measured size is under the broadcast threshold, otherwise both
    sides shuffle on customer_id and adaptive execution splits the hot key.
    """
    names = customers.select("customer_id", "customer_name")
    return (orders.join(names, on="customer_id", how="inner")
            .select("order_id", "total_amount", "order_date", "customer_id", "customer_name"))


def looked_up(rows: DataFrame) -> DataFrame:
    """``rows`` as the right side of a join; many rows become hash tables, one for each part of the left side.

    A merge join would sort the left side, and with it all rows of the busiest key in one task. A few rows are left to the
    optimizer, which may broadcast them.
    """
    return rows.hint("shuffle_hash") if rows.count() > MANY_ROWS else rows


def require_columns(df: DataFrame, columns=REQUIRED_COLUMNS) -> None:
    """Raise when any required column is missing."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {', '.join(missing)}")


def _as_date(value):
    if value is None or isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def date_range(start=None, end=None) -> tuple[dt.date | None, dt.date | None]:
    """Both ends as dates (text is ``YYYY-MM-DD``); a reversed range raises."""
    start, end = _as_date(start), _as_date(end)
    if start is not None and end is not None and start > end:
        raise ValueError(f"start date {start} is after end date {end}")
    return start, end


def date_range_predicate(start=None, end=None, column: str = "order_date") -> Column:
    """``start <= d <= end`` with both ends inclusive; null dates always fail.

    An omitted end means no bound on that side, which equals the earliest or
    latest order date the dashboard would default to.
    """
    start, end = date_range(start, end)
    d = F.col(column)
    cond = d.isNotNull()
    if start is not None:
        cond = cond & (d >= F.lit(start))
    if end is not None:
        cond = cond & (d <= F.lit(end))
    return cond


def customers_with_min_orders(df: DataFrame, min_orders: int, key: str = "customer_id") -> DataFrame:
    """Keys that have at least ``min_orders`` rows in ``df`` (one row each)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(int(min_orders))).select(key)


def filter_min_orders(df: DataFrame, min_orders: int, key: str = "customer_id") -> DataFrame:
    """All rows of the keys that have at least ``min_orders`` rows.

    Counted with a partially aggregated group-by and applied with a left semi
    join, so the hot customer's rows are never gathered in one task.
    """
    if min_orders is None or int(min_orders) <= 1:
        return df
    kept = df.join(customers_with_min_orders(df, min_orders, key), on=key, how="left_semi")
    return kept.select(*df.columns)


def orders_per_customer(df: DataFrame) -> DataFrame:
    """Rows per customer (a partially aggregated count, safe on the hot customer)."""
    return df.groupBy("customer_id").agg(F.count(F.lit(1)).alias("orders"))


def filter_spent(df: DataFrame, start_date=None, end_date=None, min_amount=None) -> DataFrame:
    """Rows in the date range with an amount of at least ``min_amount`` (0 if omitted)."""
    amount = 0 if min_amount is None else min_amount
    return df.where(date_range_predicate(start_date, end_date) & F.col("total_amount").isNotNull()
                    & (F.col("total_amount") >= F.lit(amount)))


def filter_orders(joined: DataFrame, start_date=None, end_date=None,
                  min_amount=None, min_orders=None) -> DataFrame:
    """The dashboard's filters, in order: date range, minimum amount per order,
    then customers with at least ``min_orders`` of the remaining rows.

    Omitted parameters mean the widest choice: all non-null dates, amount at
    least 0 and at least one order. A reversed date range raises.
    """
    require_columns(joined)
    spent = filter_spent(joined, start_date, end_date, min_amount)
    return filter_min_orders(spent, 1 if min_orders is None else int(min_orders))


def filter_bounds(orders: DataFrame, start_date=None, end_date=None, min_amount=None,
                  customers: DataFrame | None = None) -> DataFrame:
    """The ranges the dashboard offers: date defaults, amount limit, largest order count.

    One two-level aggregate: per customer first (so the count for the largest
    order count is combined map-side), then over all customers. With ``customers``
    only the orders of these count; they are matched one row per customer.
    """
    per_customer = bounds_per_customer(orders, [(start_date, end_date, min_amount)])
    if customers is not None:
        per_customer = of_known_customers(per_customer, customers)
    return per_customer.agg(*offered_bounds(0))


def bounds_per_customer(orders: DataFrame, views: list[tuple]) -> DataFrame:
    """What the bounds of several views need to know of each customer, from one pass over the orders.

    A view is (start_date, end_date, min_amount). View i gets ``_max_amount<i>``, the largest amount between its dates, and ``_n<i>``,
    the number of orders it keeps.
    """
    columns = [F.min("order_date").alias("_min_date"), F.max("order_date").alias("_max_date")]
    for i, (start_date, end_date, min_amount) in enumerate(views):
        in_range = date_range_predicate(start_date, end_date)
        amount = 0 if min_amount is None else min_amount
        passes = in_range & F.col("total_amount").isNotNull() & (F.col("total_amount") >= F.lit(amount))
        columns += [F.max(F.when(in_range, F.col("total_amount"))).alias(f"_max_amount{i}"),
                    F.count(F.when(passes, F.lit(1))).alias(f"_n{i}")]
    return orders.groupBy("customer_id").agg(*columns)


def offered_bounds(view: int) -> list[Column]:
    """Aggregates that turn the rows of ``bounds_per_customer`` into the ranges one view offers."""
    return [F.min("_min_date").alias("min_date"),
            F.max("_max_date").alias("max_date"),
            F.coalesce(F.max(f"_max_amount{view}").cast("bigint"), F.lit(0).cast("bigint")).alias("max_amount"),
            F.coalesce(F.max(f"_n{view}"), F.lit(0)).cast("bigint").alias("max_orders")]


def summary_metrics(df: DataFrame) -> DataFrame:
    """Total revenue (0 on empty input), unique customers and distinct orders: one row."""
    return df.agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("order_id").alias("total_orders"),
    )


def summary_of_many(df: DataFrame, rows: int) -> DataFrame:
    """``summary_metrics`` for a table of about ``rows`` orders, most of them with an id of their own.

    The ids are dealt out unsummed to parts of about MANY_ROWS, so that the ids a task holds don't grow with the table.
    """
    if rows <= MANY_ROWS:
        return summary_metrics(df)
    customers = df.groupBy("customer_id").agg(F.sum("total_amount").alias("revenue")).agg(
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_SUM).alias("total_revenue"),
        F.count("customer_id").alias("unique_customers"))
    ids = df.select("order_id").repartition(rows // MANY_ROWS + 1, "order_id")
    return customers.crossJoin(ids.agg(F.count_distinct("order_id").alias("total_orders")))


@dataclass(frozen=True)
class RunningSummary:
    """The numbers of ``summary_metrics`` over the default view, brought up to date by the orders that change.

    ``counts`` has one row for each known customer: ``entries``, its rows in the customers table, and ``orders``, how many the view has.
    """

    counts: DataFrame
    total_revenue: Decimal = Decimal(0)
    unique_customers: int = 0
    total_orders: int = 0

    @classmethod
    def of_no_orders(cls, customers: DataFrame) -> RunningSummary:
        return cls(customers.where("customer_id is not null").groupBy("customer_id")
                   .agg(F.count("*").alias("entries")).withColumn("orders", F.lit(0).cast("long")))

    def changed(self, before: DataFrame | None, after: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> RunningSummary:
        """The summary once the orders ``before`` are replaced by ``after``; an id in either is there with all its orders.

        ``keep`` stores the new counts and returns them as stored.
        """
        rows = default_view_filter(after).select("customer_id", "order_id", "total_amount", F.lit(1).alias("sign"))
        if before is not None:
            rows = rows.union(default_view_filter(before).select("customer_id", "order_id", "total_amount", F.lit(-1))).checkpoint()
        moved = rows.groupBy("customer_id").agg(
            F.sum("sign").alias("more"), F.sum(F.col("total_amount") * F.col("sign")).cast(MONEY_SUM).alias("revenue"))
        counts = keep(self.counts.select("customer_id", "entries", "orders").join(moved, "customer_id", "left").select(
            "customer_id", "entries", (F.col("orders") + F.coalesce("more", F.lit(0))).alias("orders"),
            (F.col("revenue") * F.col("entries")).cast(MONEY_SUM).alias("more_revenue")))
        revenue, customers = counts.agg(F.coalesce(F.sum("more_revenue"), F.lit(0)).cast(MONEY_SUM), F.count_if(F.col("orders") > 0)).first()
        per_id = (of_known_customers(rows.where("order_id is not null"), counts).groupBy("order_id")
                  .agg((F.max("sign") + F.min("sign")).alias("signs")))
        # Ids that only one version has; those in both add up to 0.
        orders = per_id.agg(F.coalesce(F.sum(F.signum("signs")), F.lit(0)).cast("long")).first()[0]
        return RunningSummary(counts, self.total_revenue + revenue, customers, self.total_orders + orders)


def revenue_by_customer(df: DataFrame) -> DataFrame:
    """Revenue (sum of non-null amounts, 0 if none) and row count per customer."""
    return df.groupBy("customer_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"),
        F.count(F.lit(1)).alias("orders"),
    )


def customer_revenue(df: DataFrame) -> DataFrame:
    """Revenue per customer (sum of non-null amounts, 0 if none)."""
    return df.groupBy("customer_id").agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def top_by_revenue(revenue: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` rows of (customer_id, revenue) with the highest revenue; ties go to the lower id.

    A top-k (TakeOrderedAndProject): only ``k`` rows per partition travel,
    and the rank is numbered on those rows.
    """
    order = [F.col("revenue").desc(), F.col("customer_id").asc()]
    best = revenue.orderBy(*order).limit(int(k))
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "customer_id", "revenue")


def top_customers(df: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers of the order rows ``df`` with the highest revenue."""
    return top_by_revenue(customer_revenue(df), k)


def weekly_sums(df: DataFrame, keys=()) -> DataFrame:
    """Revenue per Monday-to-Sunday week (labelled by its Sunday) and ``keys``; null dates left out."""
    return (df.where(F.col("order_date").isNotNull())
            .groupBy(week_ending_sunday("order_date").alias("week_end"), *keys)
            .agg(F.sum("total_amount").alias("revenue")))


def fill_weeks(weekly: DataFrame) -> DataFrame:
    """Every week from the first to the last week of ``weekly``; empty weeks get revenue 0.

    The sums are read twice, so they are written to the checkpoint folder first (one row per week).
    """
    weekly = weekly.checkpoint()
    filled = week_calendar(weekly).join(weekly, on="week_end", how="left")
    return filled.select(
        "week_end", F.coalesce(F.col("revenue"), F.lit(0)).cast(MONEY_SUM).alias("revenue"))


def weekly_revenue(df: DataFrame, fill_gaps: bool = True) -> DataFrame:
    """Revenue per Monday-to-Sunday week labelled by its Sunday.

    With ``fill_gaps`` every week from the first to the last week of the rows
    appears, empty weeks with revenue 0. Rows with a null date are left out.
    """
    weekly = weekly_sums(df)
    if fill_gaps:
        return fill_weeks(weekly)
    return weekly.select("week_end", F.col("revenue").cast(MONEY_SUM).alias("revenue"))


def of_known_customers(df: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Rows of ``df`` whose customer exists (a semi join: rows are never repeated)."""
    return df.join(customers.select(key), on=key, how="left_semi").select(*df.columns)


def default_view_filter(df: DataFrame) -> DataFrame:
    """Order rows the dashboard's default filters keep: a date and an amount of at least 0."""
    return df.where(F.col("order_date").isNotNull() & F.col("total_amount").isNotNull()
                    & (F.col("total_amount") >= 0))


def default_view(joined: DataFrame) -> DataFrame:
    """Rows the dashboard's default filters keep: a date and an amount of at least 0."""
    return filter_orders(joined)


def approx_weekly_customers(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per week (HyperLogLog++, relative error ``rsd``)."""
    return (df.where(F.col("order_date").isNotNull())
            .groupBy(week_ending_sunday("order_date").alias("week_end"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("customers")))


def monthly_cohorts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Active customers and revenue per month of first order and month of order.

    Orders are summed per customer and month first. The later steps see a customer once a month,
    however many orders it has.
    """
    monthly = (orders.groupBy("customer_id", F.trunc("order_date", "month").alias("order_month"))
               .agg(F.sum("total_amount").alias("revenue")))
    first = F.min("order_month").over(Window.partitionBy("customer_id"))
    cohorts = (of_known_customers(monthly, customers).withColumn("cohort_month", first)
               .groupBy("cohort_month", "order_month")
               .agg(F.count(F.lit(1)).alias("active_customers"), F.sum("revenue").cast(MONEY_SUM).alias("revenue")))
    everyone = F.max(F.when(F.col("order_month") == F.col("cohort_month"), F.col("active_customers")))
    return (cohorts.withColumn("cohort_customers", everyone.over(Window.partitionBy("cohort_month")))
            .select("cohort_month", "order_month", "cohort_customers", "active_customers", "revenue"))


def revenue_completeness(orders: DataFrame) -> DataFrame:
    """Revenue per week of order, and how much of it had arrived by the week's end, 7 and 30 days later.

    ``orders`` has order_date, total_amount and arrival, the day an order came in. An order without
    arrival counts in the revenue alone; one without order_date is left out.
    """
    def money(amount: Column) -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(MONEY_SUM)

    def within(days: int) -> Column:
        return money(F.when(F.col("arrival") <= F.date_add("week_end", days), F.col("total_amount")))

    return (orders.where("order_date is not null").withColumn("week_end", week_ending_sunday("order_date"))
            .groupBy("week_end")
            .agg(money(F.col("total_amount")).alias("revenue"), within(0).alias("by_week_end"),
                 within(7).alias("after_7_days"), within(30).alias("after_30_days"),
                 F.max("arrival").alias("last_arrival")))


def restated_months(before: DataFrame, after: DataFrame) -> DataFrame:
    """Orders and revenue per month of order in two versions of the orders; orders without a date form a month of their own."""
    versions = before.withColumn("_new", F.lit(False)).unionByName(after.withColumn("_new", F.lit(True)))

    def of(new: bool, value: Column) -> Column:
        return F.when(F.col("_new") == new, value)

    def revenue(new: bool) -> Column:
        return F.coalesce(F.sum(of(new, F.col("total_amount"))), F.lit(0)).cast(MONEY_SUM)

    return versions.groupBy(F.trunc("order_date", "month").alias("month")).agg(
        F.count(of(False, F.lit(1))).alias("orders_before"), F.count(of(True, F.lit(1))).alias("orders_after"),
        revenue(False).alias("revenue_before"), revenue(True).alias("revenue_after"))


def customer_value_scores(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Scores of 1 to 5 for how recently, how often and for how much each known customer ordered.

    A score is 1 plus the number of fifths of the customers that lie below, so equal values score alike. The four values at
    which a score rises are looked up exactly, which takes no sort of all customers in one task.
    """
    values = {"recency_score": F.unix_date("last_order"), "frequency_score": F.col("orders"), "revenue_score": F.col("revenue")}
    per_customer = of_known_customers(orders.groupBy("customer_id").agg(
        F.max("order_date").alias("last_order"), F.count(F.lit(1)).alias("orders"),
        F.sum("total_amount").cast(MONEY_SUM).alias("revenue")), customers).checkpoint()

    def places(n: int) -> list[int]:
        """At least k fifths of n customers lie below a value if the one at place ceil(k * n / 5) does."""
        return [-(-k * n // 5) - 1 for k in range(1, 5)] if n else []

    scores = []
    for name, value in values.items():
        n, found = values_at_ranks(per_customer.select(value.alias("value")), "value", places)
        scores.append(sum(((value > found[place]).cast("int") for place in places(n)), F.lit(1)).alias(name))
    return per_customer.select("*", *scores)
