"""Ingest jobs: parse the exports, clean them and load the customers and
orders tables; merge exports into stored tables; report what cleaning drops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import audits, cleaning, reporting
from larder.operators import features as feat
from larder.plans import dashboard
from larder.sources.csv import read_export_csv
from larder.sources.store import Merge, TableStore
from larder.sources.tables import customer_export, order_export, stored_customers, stored_orders


def typed_order_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.typed_order_rows(order_export(spark, tables_dir))


def typed_customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.typed_customer_rows(customer_export(spark, tables_dir))


def cleaned_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.ingest_customers(typed_customer_rows(spark, tables_dir))


def cleaned_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.ingest_orders(typed_order_rows(spark, tables_dir))


def ingest_customer_file(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean the customer export and replace the customers table with it."""
    store = store or TableStore.for_session(spark)
    store.write(cleaned_customers(spark, tables_dir), "customers", schemas.CUSTOMERS)
    return store.read("customers")


def ingest_order_file(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Clean the order export and replace the orders table with it."""
    store = store or TableStore.for_session(spark)
    store.write(cleaned_orders(spark, tables_dir), "orders", schemas.ORDERS)
    return store.read("orders")


def ingest_customer_csv_files(spark: SparkSession, csv_path: str, store: TableStore | None = None) -> DataFrame:
    """Clean customer export CSV files (header with customer_id and name) into the customers table."""
    store = store or TableStore.for_session(spark)
    lines = read_export_csv(spark, csv_path, ["customer_id", "name"])
    store.write(cleaning.ingest_customers(cleaning.typed_customer_rows(lines)), "customers", schemas.CUSTOMERS)
    return store.read("customers")


def ingest_order_csv_files(spark: SparkSession, csv_path: str, store: TableStore | None = None) -> DataFrame:
    """Clean order export CSV files (header with id, customer_id, total_amount, created_at) into orders."""
    store = store or TableStore.for_session(spark)
    lines = read_export_csv(spark, csv_path, ["id", "customer_id", "total_amount", "created_at"])
    store.write(cleaning.ingest_orders(cleaning.typed_order_rows(lines)), "orders", schemas.ORDERS)
    return store.read("orders")


def ingest_cleaning_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning.cleaning_report(typed_customer_rows(spark, tables_dir), typed_order_rows(spark, tables_dir))


def etl_run(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load both exports as the customers and orders tables in one run.

    Both tables are written in full first and only then made current, so a
    bad value or a failed write raises and leaves the previous tables current.
    Returns rows read and written per table.
    """
    store = store or TableStore.for_session(spark)
    customers_export = customer_export(spark, tables_dir)
    orders_export = order_export(spark, tables_dir)
    customers = cleaning.ingest_customers(cleaning.typed_customer_rows(customers_export))
    orders = cleaning.ingest_orders(cleaning.typed_order_rows(orders_export))
    staged = [store.stage(customers, "customers", schemas.CUSTOMERS),
              store.stage(orders, "orders", schemas.ORDERS)]
    for version in staged:
        store.commit(version)
    counts = [(name, export.count(), store.read(name).count())
              for name, export in (("customers", customers_export), ("orders", orders_export))]
    return spark.createDataFrame(counts, "table_name string, rows_read bigint, rows_written bigint")


def drop_negative_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sign rule alone over the typed order lines."""
    return cleaning.apply_sign_rule(typed_order_rows(spark, tables_dir))


def dedupe_orders_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first typed line per order id in file order, nothing else cleaned."""
    return cleaning.keep_first_per_key(typed_order_rows(spark, tables_dir), "order_id")


def upsert_customers_from_file(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the cleaned customer export into the stored customers by id; export wins."""
    store = store or TableStore.for_session(spark)
    merged = cleaning.upsert_by_key(stored_customers(spark, tables_dir),
                                    cleaned_customers(spark, tables_dir), "customer_id")
    store.write(merged, "customers", schemas.CUSTOMERS)
    return store.read("customers")


def upsert_orders_from_file(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the cleaned order export into the stored orders by order id; export wins."""
    store = store or TableStore.for_session(spark)
    merged = cleaning.upsert_by_key(stored_orders(spark, tables_dir),
                                    cleaned_orders(spark, tables_dir), "order_id")
    store.write(merged, "orders", schemas.ORDERS)
    return store.read("orders")


def merge_orders(store: TableStore, orders: DataFrame) -> Merge:
    """Merge cleaned orders by id into the orders table, which is kept by month."""
    return store.merge_by_month(orders, "orders", schemas.ORDERS, "order_id", "order_date")


def restated_order_months(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge the order export into the stored orders, kept by month, and show how it restates each changed month's revenue."""
    store = store or TableStore.for_session(spark)
    store.write_by_month(stored_orders(spark, tables_dir), "orders", schemas.ORDERS, "order_date")
    merge = merge_orders(store, cleaned_orders(spark, tables_dir))
    return reporting.restated_months(merge.before, merge.after)


def ingest_then_dashboard(spark: SparkSession, tables_dir: str, start_date="2024-04-01", end_date="2024-09-30",
                          min_amount=1000, min_orders=3, store: TableStore | None = None) -> DataFrame:
    """Load both exports, then show the dashboard for the user's filters from the fresh tables.

    The orders are kept by month, so that the view opens only the months between its dates. Its orders, headline numbers, top
    customers and weekly revenue are written as the tables ``view_fresh_...``; the orders are returned.
    """
    store = store or TableStore.for_session(spark)
    start_date, end_date = reporting.date_range(start_date, end_date)
    store.write(cleaned_customers(spark, tables_dir), "customers", schemas.CUSTOMERS)
    store.write_by_month(cleaned_orders(spark, tables_dir), "orders", schemas.ORDERS, "order_date")
    view = dashboard.filter_order_table(store.read("orders", start_date, end_date), store.read("customers"),
                                        start_date, end_date, min_amount, min_orders)
    return dashboard.write_view(store, "fresh", view)


def feature_table_refresh(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Merge both exports into the stored tables, rebuild the feature table and list the customers whose features changed.

    The stored tables are those of an earlier refresh if ``store`` holds them, else those in ``tables_dir``.
    """
    earlier = store is not None and store.exists("orders") and store.exists("customers")
    store = store or TableStore.for_session(spark)
    if not earlier:
        store.write(stored_customers(spark, tables_dir), "customers", schemas.CUSTOMERS)
        store.write_by_month(stored_orders(spark, tables_dir), "orders", schemas.ORDERS, "order_date")
    before = feat.build_customer_features(store.read("customers"), store.read("orders")).table.checkpoint()
    merged = cleaning.upsert_by_key(store.read("customers"), cleaned_customers(spark, tables_dir), "customer_id")
    store.write(merged, "customers", schemas.CUSTOMERS)
    merge_orders(store, cleaned_orders(spark, tables_dir))
    after = feat.build_customer_features(store.read("customers"), store.read("orders")).table
    store.write(after, "customer_data", schemas.CUSTOMER_DATA)
    return feat.changed_features(before, store.read("customer_data"))


def monthly_order_loads(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the order export month by month, and report the dashboard's headline numbers after every load.

    The files of one month, named ``orders_YYYYMM...``, are cleaned on their own and merged into the orders table
    that the load before left. The table is kept by month of order, and a load rewrites only the months it changes. The headline
    numbers are counted on the whole table once; after each load its orders are read from the table as it was and as it is now, and
    the numbers move by the difference. Each customer's number of orders is staged as ``view_orders`` for that, and never made current.
    Only the names of the months reach the driver.
    """
    store = store or TableStore.for_session(spark)
    customers = upsert_customers_from_file(spark, tables_dir, store)
    export, month = order_export(spark, tables_dir), F.substring("src_file", 1, len("orders_YYYYMM"))
    store.write_by_month(stored_orders(spark, tables_dir), "orders", schemas.ORDERS, "order_date")

    def keep(counts: DataFrame) -> DataFrame:
        return spark.read.schema(counts.schema).parquet(store.stage(counts, "view_orders")[1])

    summary = reporting.RunningSummary.of_no_orders(customers).changed(None, store.read("orders"), keep)
    lines = []
    for load, in export.select(month.alias("load")).distinct().orderBy("load").collect():
        files = export.where(F.col("src_file").startswith(load) & (month == load))
        merge = merge_orders(store, cleaning.ingest_orders(cleaning.typed_order_rows(files)))
        summary = summary.changed(merge.touched_before, merge.touched_after, keep)
        lines.append((load, merge.added, merge.replaced, summary.total_revenue, summary.unique_customers, summary.total_orders))
    return spark.createDataFrame(lines, "load string, orders_added bigint, orders_replaced bigint, "
                                        "total_revenue decimal(28,2), unique_customers bigint, total_orders bigint")


def weekly_revenue_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each week's revenue had arrived in export files by the week's end, and later.

    An order arrives on the export day that the name of its file holds.
    """
    orders = cleaning.ingest_orders(typed_order_rows(spark, tables_dir), keep_source=True)
    return reporting.revenue_completeness(orders.withColumn("arrival", cleaning.export_day("src_file")))


def order_load_with_quarantine(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Load the order export even if some values are unreadable; every line not loaded goes to ``order_quarantine``.

    Both tables are written in full before either becomes current. Returns the quarantined lines.
    """
    store = store or TableStore.for_session(spark)
    orders, left_out = cleaning.load_readable_orders(order_export(spark, tables_dir))
    for version in [store.stage(orders, "orders", schemas.ORDERS), store.stage(left_out, "order_quarantine")]:
        store.commit(version)
    return store.read("order_quarantine")


def order_version_history(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """Rebuild every order's history from the export files into the table ``order_history``.

    What was known of an order on a day is its last version with ``valid_from`` on or before that day.
    """
    store = store or TableStore.for_session(spark)
    store.write(cleaning.order_versions(typed_order_rows(spark, tables_dir)), "order_history")
    return store.read("order_history")


def reconcile_orders_with_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders on which the stored orders table and the cleaned export disagree."""
    return audits.order_differences(stored_orders(spark, tables_dir), cleaned_orders(spark, tables_dir))


def ingest_then_customer_features(spark: SparkSession, tables_dir: str,
                                  store: TableStore | None = None) -> DataFrame:
    """Load both exports, then build customer_data from the freshly written tables."""
    store = store or TableStore.for_session(spark)
    etl_run(spark, tables_dir, store).collect()
    run = feat.build_customer_features(store.read("customers"), store.read("orders"))
    store.write(run.table, "customer_data", schemas.CUSTOMER_DATA)
    return store.read("customer_data")
