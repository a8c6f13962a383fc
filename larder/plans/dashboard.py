"""Dashboard jobs: filtered order table, headline numbers, top customers and
weekly revenue, plus the same views over the whole history.

The dashboard's default parameters for a narrowed view are one calendar year
(2023), orders of at least 1,000 and customers with at least five such orders.
"""

from __future__ import annotations

import datetime as dt
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import reporting
from larder.sources.store import TableStore
from larder.sources.tables import stored_customers, stored_orders

# The narrowed dashboard view the jobs below report on.
START_DATE = dt.date(2023, 1, 1)
END_DATE = dt.date(2023, 12, 31)
MIN_AMOUNT = 1000
MIN_ORDERS = 5

# Filters that users of the dashboard saved; what a view leaves out takes its default.
SAVED_VIEWS = {
    "everything": {},
    "year_2022": {"start_date": dt.date(2022, 1, 1), "end_date": dt.date(2022, 12, 31)},
    "since_november": {"start_date": dt.date(2023, 11, 1)},
    "big_orders": {"min_amount": 5000},
    "regulars": {"end_date": dt.date(2023, 6, 30), "min_orders": 10},
}


def joined_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored orders joined to their customers (orders of unknown customers drop out)."""
    return reporting.join_orders_customers(stored_orders(spark, tables_dir),
                                           reporting.looked_up(stored_customers(spark, tables_dir)))


def filtered_orders(spark: SparkSession, tables_dir: str, start_date=START_DATE, end_date=END_DATE,
                    min_amount=MIN_AMOUNT, min_orders=MIN_ORDERS) -> DataFrame:
    """The dashboard's filtered order table over the stored tables."""
    return filter_order_table(stored_orders(spark, tables_dir), stored_customers(spark, tables_dir),
                              start_date, end_date, min_amount, min_orders)


def filter_order_table(orders: DataFrame, customers: DataFrame, start_date=None, end_date=None,
                       min_amount=None, min_orders=None) -> DataFrame:
    """Orders of known customers that pass the filters; an omitted filter keeps everything it can.

    Customers with enough orders are found from counts and written to the checkpoint folder first. The orders
    then meet them in a single join whose stage does nothing else, so that adaptive execution can split
    the busiest customer.
    """
    orders = reporting.filter_spent(orders, start_date, end_date, min_amount)
    wanted = reporting.customers_with_min_orders(orders, 1 if min_orders is None else min_orders)
    return reporting.join_orders_customers(orders, reporting.of_known_customers(customers, wanted).checkpoint())


def dashboard_filtered_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filtered_orders(spark, tables_dir)


def dashboard_filter_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Default dates, amount limit and largest order count the filters offer."""
    return reporting.filter_bounds(stored_orders(spark, tables_dir), START_DATE, END_DATE, MIN_AMOUNT,
                                   stored_customers(spark, tables_dir))


def orders_per_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders per customer after the date and amount filters: the order-count filter's choices."""
    spent = reporting.filter_spent(stored_orders(spark, tables_dir), START_DATE, END_DATE, MIN_AMOUNT)
    return reporting.of_known_customers(reporting.orders_per_customer(spent), stored_customers(spark, tables_dir))


def dashboard_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.summary_metrics(filtered_orders(spark, tables_dir))


def dashboard_top_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best customers of the narrowed view, summed per customer before matching customers."""
    return top_customers_of(stored_orders(spark, tables_dir), stored_customers(spark, tables_dir),
                            START_DATE, END_DATE, MIN_AMOUNT, MIN_ORDERS)


def top_customers_of(orders: DataFrame, customers: DataFrame, start_date=None, end_date=None, min_amount=None,
                     min_orders=None, k: int = 10) -> DataFrame:
    """The best ``k`` known customers by revenue of the orders that pass the filters.

    Orders are only aggregated. The join with the customers sees one row per customer on both sides; an inner join, as a semi
    join would be pushed below the aggregate.
    """
    revenue = reporting.revenue_by_customer(reporting.filter_spent(orders, start_date, end_date, min_amount))
    enough = revenue.where(F.col("orders") >= (1 if min_orders is None else int(min_orders)))
    known = enough.join(customers.select("customer_id").distinct(), "customer_id").select("customer_id", "revenue")
    return reporting.top_by_revenue(known, k)


def dashboard_weekly_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.weekly_revenue(filtered_orders(spark, tables_dir), fill_gaps=True)


def dashboard_datasets_from(filtered: DataFrame, k: int = 10) -> dict[str, DataFrame]:
    """The four datasets of one dashboard view, all read from one filtered result."""
    return {
        "filtered_orders": filtered,
        "summary": reporting.summary_metrics(filtered),
        "top_customers": reporting.top_customers(filtered, k),
        "weekly_revenue": reporting.weekly_revenue(filtered, fill_gaps=True),
    }


def dashboard_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dashboard view as a single long table: (dataset, item, measure, value).

    Rows of the filtered order table also carry order_date, customer_id and customer_name.

    The filtered rows are checkpointed once to the shared checkpoint folder,
    so the four datasets read one materialised result instead of re-running
    the join and filters four times, and a lost executor does not lose it.
    """
    filtered = filtered_orders(spark, tables_dir).checkpoint(eager=True)
    parts = dashboard_datasets_from(filtered)
    value = "decimal(28,2)"
    rows = parts["filtered_orders"].select(
        F.lit("filtered_orders").alias("dataset"), F.col("order_id").cast("string").alias("item"),
        F.lit("total_amount").alias("measure"), F.col("total_amount").cast(value).alias("value"),
        "order_date", "customer_id", "customer_name")
    summary = parts["summary"].select(F.explode(F.array(
        F.struct(F.lit("total_revenue").alias("m"), F.col("total_revenue").cast(value).alias("v")),
        F.struct(F.lit("unique_customers").alias("m"), F.col("unique_customers").cast(value).alias("v")),
        F.struct(F.lit("total_orders").alias("m"), F.col("total_orders").cast(value).alias("v")),
    )).alias("s")).select(F.lit("summary").alias("dataset"), F.lit(None).cast("string").alias("item"),
                          F.col("s.m").alias("measure"), F.col("s.v").alias("value"))
    top = parts["top_customers"].select(
        F.lit("top_customers").alias("dataset"),
        F.concat_ws(":", F.col("rank").cast("string"), F.col("customer_id").cast("string")).alias("item"),
        F.lit("revenue").alias("measure"), F.col("revenue").cast(value).alias("value"))
    weekly = parts["weekly_revenue"].select(
        F.lit("weekly_revenue").alias("dataset"), F.col("week_end").cast("string").alias("item"),
        F.lit("revenue").alias("measure"), F.col("revenue").cast(value).alias("value"))
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), [rows, summary, top, weekly])


def join_orders_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return joined_orders(spark, tables_dir)


def revenue_by_customer(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revenue and order count per customer over all joined orders.

    Customer ids are unique in the customers table, so orders are summed per
    customer first and only then matched to existing customers: the join
    sees one row per customer, and the busiest customer's orders are combined
    map-side instead of meeting in one join task.
    """
    per_customer = reporting.revenue_by_customer(stored_orders(spark, tables_dir))
    return reporting.of_known_customers(per_customer, stored_customers(spark, tables_dir))


def all_time_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Joined orders the dashboard's default (widest) filters keep."""
    return reporting.default_view(joined_orders(spark, tables_dir))


def top_customers_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top ten customers of the default view, summed per customer before matching customers."""
    revenue = reporting.customer_revenue(reporting.default_view_filter(stored_orders(spark, tables_dir)))
    known = reporting.of_known_customers(revenue, stored_customers(spark, tables_dir))
    return reporting.top_by_revenue(known, 10)


def weekly_revenue_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly revenue of the default view, summed per customer and week before matching customers."""
    partial = reporting.weekly_sums(reporting.default_view_filter(stored_orders(spark, tables_dir)),
                                    keys=["customer_id"])
    known = reporting.of_known_customers(partial, stored_customers(spark, tables_dir))
    weekly = known.groupBy("week_end").agg(F.sum("revenue").alias("revenue"))
    return reporting.fill_weeks(weekly)


def summary_all_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reporting.summary_of_many(all_time_view(spark, tables_dir), stored_orders(spark, tables_dir).count())


def approx_weekly_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per week over all joined orders."""
    return reporting.approx_weekly_customers(joined_orders(spark, tables_dir))


def write_view(store: TableStore, name: str, filtered: DataFrame) -> DataFrame:
    """Write what one dashboard view shows and return its orders as read back.

    The filtered orders, their headline numbers, the top ten customers and the weekly revenue become the tables
    ``view_<name>_orders``, ``view_<name>_summary``, ``view_<name>_top_customers`` and ``view_<name>_weekly_revenue``.
    """
    store.write(filtered, f"view_{name}_orders")
    filtered = store.read(f"view_{name}_orders")
    store.write(reporting.summary_of_many(filtered, filtered.count()), f"view_{name}_summary")
    store.write(reporting.top_customers(filtered, 10), f"view_{name}_top_customers")
    store.write(reporting.weekly_revenue(filtered), f"view_{name}_weekly_revenue")
    return filtered


def save_view(store: TableStore, name: str, orders: DataFrame, customers: DataFrame, start_date=None, end_date=None,
              min_amount=None, min_orders=None) -> tuple:
    """Write one dashboard view's tables and return its line of the overview; see ``save_views``."""
    filters = {"start_date": start_date, "end_date": end_date, "min_amount": min_amount, "min_orders": min_orders}
    return save_views(store, orders, customers, {name: filters})[0]


def save_views(store: TableStore, orders: DataFrame, customers: DataFrame, views: dict[str, dict]) -> list[tuple]:
    """Write the tables of several dashboard views (see ``write_view``) and return their lines of the overview.

    A view's filters are start_date, end_date, min_amount and min_orders, each of which may be left out. One pass over the orders
    finds the limits of all views and their customers; after that each view reads the orders once.
    """
    spent = [tuple(filters.get(key) for key in ("start_date", "end_date", "min_amount")) for filters in views.values()]
    known = customers.join(reporting.bounds_per_customer(orders, spent), "customer_id").checkpoint()
    lines = []
    for i, (name, filters) in enumerate(views.items()):
        min_orders = filters.get("min_orders")
        wanted = known.where(F.col(f"_n{i}") >= (1 if min_orders is None else max(1, int(min_orders))))
        write_view(store, name, reporting.join_orders_customers(reporting.filter_spent(orders, *spent[i]),
                                                                reporting.looked_up(wanted)))
        bounds = known.agg(*reporting.offered_bounds(i)).first()
        lines.append((name, spent[i][0] or bounds["min_date"], spent[i][1] or bounds["max_date"], bounds["max_amount"],
                      bounds["max_orders"], *store.read(f"view_{name}_summary").first()))
    return lines


def dashboard_saved_views(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Refresh every saved view: the dates applied, the limits its filters offer and its headline numbers."""
    store = store or TableStore.for_session(spark)
    orders, customers = stored_orders(spark, tables_dir), stored_customers(spark, tables_dir)
    return spark.createDataFrame(
        save_views(store, orders, customers, SAVED_VIEWS), "view string, start_date date, end_date date, max_amount bigint, max_orders bigint, "
               "total_revenue decimal(28,2), unique_customers bigint, total_orders bigint")


def customer_first_order_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers by the month of their first order: how many order in each later month, and for how much."""
    orders = reporting.default_view_filter(stored_orders(spark, tables_dir))
    return reporting.monthly_cohorts(orders, stored_customers(spark, tables_dir))


def customer_value_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every customer of the default view from 1 to 5 by last order, number of orders and revenue."""
    orders = reporting.default_view_filter(stored_orders(spark, tables_dir))
    return reporting.customer_value_scores(orders, stored_customers(spark, tables_dir))
