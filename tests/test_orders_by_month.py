"""The orders table kept by month: merges touch only changed months, and readers open only the months they want. All rows are made up."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from larder import __main__, schemas
from larder.operators import reporting
from larder.plans import dashboard, ingest
from larder.sources.store import TableStore


def orders(spark, *rows):
    return spark.createDataFrame([(i, day and dt.date.fromisoformat(day), amount, 7) for i, day, amount in rows],
                                 "order_id long, order_date date, total_amount int, customer_id long")


@pytest.fixture
def store(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write_by_month(orders(spark, (1, "2022-12-31", 5), (2, "2023-01-01", 6), (3, "2023-02-01", 7), (4, None, 8),
                                (None, "2023-03-01", 9)), "orders", schemas.ORDERS, "order_date")
    return store


def merge(store, *rows):
    return ingest.merge_orders(store, orders(store.spark, *rows))


def contents(frame):
    return sorted((str(r.order_id), str(r.order_date), int(r.total_amount)) for r in frame.collect())


def test_untouched_months_keep_their_files(store):
    old = {part.month: part.location for part in store.parts("orders")}
    done = merge(store, (2, "2023-02-05", 6), (3, "2023-02-01", 7), (9, "2023-04-01", 1))
    new = {part.month: part.location for part in store.parts("orders")}
    assert (done.months, done.added, done.replaced) == (["2023-01", "2023-02", "2023-04"], 1, 2)
    assert old.keys() - new.keys() == {"2023-01"} and new.keys() - old.keys() == {"2023-04"}
    assert [month for month in old.keys() & new.keys() if old[month] != new[month]] == ["2023-02"]
    assert contents(store.read("orders")) == [
        ("1", "2022-12-31", 5), ("2", "2023-02-05", 6), ("3", "2023-02-01", 7), ("4", "None", 8), ("9", "2023-04-01", 1),
        ("None", "2023-03-01", 9)]
    assert contents(done.before) == [("2", "2023-01-01", 6), ("3", "2023-02-01", 7)]


def test_a_merge_without_changes_writes_no_version(store):
    before = store.parts("orders")
    done = merge(store, (1, "2022-12-31", 5), (4, None, 8))
    assert done.months == [] and store.parts("orders") == before and done.before.count() == done.after.count() == 0
    assert merge(store, (None, "2023-03-01", 9)).months == ["2023-03"]


def test_readers_keep_the_version_they_opened(store):
    reader = store.read("orders")
    merge(store, (1, "2022-12-31", 50), (2, "2023-01-01", 60))
    assert sum(amount for *_, amount in contents(reader)) == 35


def test_a_view_of_one_year_opens_that_years_months(store):
    view = store.read("orders", *reporting.date_range("2023-01-15", "2023-12-31")).where(
        reporting.date_range_predicate("2023-01-15", "2023-12-31"))
    assert {re.search("_month=([^/]*)", file)[1] for file in view.inputFiles()} == {"2023-01", "2023-02", "2023-03"}
    assert view.count() == 2
    assert contents(store.read("orders", end_date=dt.date(2022, 12, 1))) == [("1", "2022-12-31", 5)]


def test_an_empty_table_can_be_kept_by_month(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write_by_month(orders(spark), "orders", schemas.ORDERS, "order_date")
    assert store.exists("orders") and store.read("orders").count() == 0
    assert merge(store, (1, "2024-01-01", 5)).added == 1


def test_refreshing_again_changes_no_customer(spark, small_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert ingest.feature_table_refresh(spark, small_dir, store).count() > 0
    assert ingest.feature_table_refresh(spark, small_dir, store).count() == 0


def test_filters_on_the_command_line(spark, small_dir, monkeypatch, capsys):
    monkeypatch.setattr("larder.session.build_session", lambda _: spark)
    __main__.main(["filtered_orders", small_dir, "--start-date", "2023-05-01", "--end-date", "2023-05-31", "--min-orders", "1", "--rows", "5"])
    assert "|2023-05-" in capsys.readouterr().out
    with pytest.raises(ValueError, match="is after"):
        __main__.main(["ingest_then_dashboard", small_dir, "--start-date", "2024-05-01", "--end-date", "2024-04-30"])
    with pytest.raises(SystemExit):
        __main__.main(["row_counts", small_dir, "--min-orders", "2"])


def test_top_customers_join_one_row_per_customer(spark, small_dir):
    plan = dashboard.dashboard_top_customers(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Join", 1)
    assert "Join" not in below and re.search(r"Aggregate \[customer_id#\d+L\], \[customer_id#\d+L, .*sum", below)
    assert "total_amount" not in above
