"""Quarantined order lines and order histories. All lines are made up for the test, bad values included."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from larder.operators import cleaning, metrics

LINE = "src_file string, src_line long, id string, customer_id string, total_amount string, created_at string"


@pytest.fixture()
def lines(spark):
    first, second = "orders_20240131.csv", "orders_20240201.csv"
    return spark.createDataFrame([
        (first, 2, "1", "7", "10", "2024-01-30"), (first, 3, "1", "7", "10.00", "2024-01-30 00:00:00"),
        (first, 4, "1x", "7", "-10", "2024-01-30"), (first, 5, "2", "7", "1.005", "2024-01-30"),
        (first, 6, "2", "7", "5", "2024-02-30"), (first, 7, "2", None, "5", "2024-01-30"),
        (first, 8, None, "8", "5", "NA"), (first, 9, "NA", "8", "6", ""), (first, 10, "3", "8", None, None),
        (second, 2, "1", "7", "12", "2024-01-30"), (second, 3, "1", "7", "10", "2024-01-30"), (second, 3, "1", "7", "10", "2024-01-30"),
    ], LINE)


def test_lines_left_out_and_loaded_add_up(lines):
    orders, left_out = cleaning.load_readable_orders(lines)
    assert {row.order_id for row in orders.collect()} == {1, 3, None}
    found = left_out.collect()
    assert len(found) + orders.count() == lines.count()
    # The only negative amount stands on an unreadable line, so the missing amount of order 3 is loaded.
    assert Counter(row.reason for row in found) == {"unreadable_value": 3, "missing_customer_id": 1, "duplicate_key": 5}
    repeated = {(row.src_file[7:15], row.src_line, row.kept_line) for row in found if row.reason == "duplicate_key"}
    assert repeated == {("20240131", 3, 2), ("20240131", 9, 8), ("20240201", 2, 2), ("20240201", 3, 2)}


def test_values_that_return_are_a_new_version(lines):
    readable = lines.where("id = '1'")
    got = cleaning.order_versions(cleaning.typed_order_rows(readable)).orderBy("version").collect()
    january, february = dt.date(2024, 1, 31), dt.date(2024, 2, 1)
    assert [(row.version, int(row.total_amount), row.valid_from, row.valid_to, row.lines) for row in got] == [
        (1, 10, january, february, 2), (2, 12, february, february, 1), (3, 10, february, None, 2)]


def test_empty_export(spark):
    empty = spark.createDataFrame([], LINE)
    assert [part.count() for part in cleaning.load_readable_orders(empty)] == [0, 0]
    assert cleaning.order_versions(cleaning.typed_order_rows(empty)).count() == 0


def test_area_under_roc_counts_equal_scores_half(spark):
    rows = [(1, 0.9), (0, 0.9), (1, 0.4), (0, 0.4), (0, 0.1), (1, 0.1), (1, 0.95)]
    scores = [[score for label, score in rows if label == wanted] for wanted in (1, 0)]
    pairs = [(a > b) + (a == b) / 2 for a in scores[0] for b in scores[1]]
    scored = spark.createDataFrame(rows, "label int, probability double")
    assert metrics.area_under_roc(scored) == pytest.approx(sum(pairs) / len(pairs))
    assert metrics.area_under_roc(scored.where("label = 1")) is None
