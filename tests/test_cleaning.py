"""Cleaning and audit operators on small hand-built rows with odd cases."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from larder.functions.parsing import MISSING_TOKENS
from larder.operators import audits, cleaning

EXPORT = "src_file string, src_line bigint, id string, customer_id string, total_amount string, created_at string"


def _export(spark, rows):
    return spark.createDataFrame(rows, EXPORT)


def test_missing_tokens_and_number_forms(spark):
    rows = [("a.csv", i + 2, "1", tok, "5", "2024-01-01") for i, tok in enumerate(MISSING_TOKENS)]
    rows += [("a.csv", 40, "2", "1234.0", "1250.00", "2024-01-02 03:04:05"),
             ("a.csv", 41, "3", "  7", "1", "2024-01-02")]
    typed = cleaning.typed_order_rows(_export(spark, rows[:-1])).orderBy("src_line").collect()
    assert all(r.customer_id is None for r in typed[:len(MISSING_TOKENS)])
    last = typed[-1]
    assert (last.customer_id, last.total_amount, last.created_at) == (
        1234, Decimal("1250.00"), dt.datetime(2024, 1, 2, 3, 4, 5))
    with pytest.raises(Exception, match="cannot parse customer id"):
        cleaning.typed_order_rows(_export(spark, rows[-1:])).collect()


def test_fraction_in_an_id_fails(spark):
    with pytest.raises(Exception, match="cannot parse order id"):
        cleaning.typed_order_rows(_export(spark, [("a.csv", 2, "12.5", "1", "5", "2024-01-01")])).collect()


def test_more_than_two_decimals_fail(spark):
    with pytest.raises(Exception, match="cannot parse total_amount"):
        cleaning.typed_order_rows(_export(spark, [("a.csv", 2, "1", "1", "5.125", "2024-01-01")])).collect()


def test_keep_first_uses_file_order_and_groups_null_keys(spark):
    rows = [("b.csv", 2, "10", "1", "100", "2024-01-01"),
            ("a.csv", 9, "10", "1", "200", "2024-01-01"),   # earlier file wins
            ("a.csv", 3, None, "1", "1", "2024-01-01"),
            ("a.csv", 2, None, "1", "2", "2024-01-01"),     # null ids: one group
            ("a.csv", 4, "11", "1", "3", "2024-01-01")]
    kept = cleaning.keep_first_per_key(cleaning.typed_order_rows(_export(spark, rows)), "order_id")
    got = sorted((r.order_id or 0, int(r.total_amount)) for r in kept.collect())
    assert got == [(0, 2), (10, 200), (11, 3)]


def test_sign_rule_runs_before_dedupe(spark):
    rows = [("a.csv", 2, "5", "1", "-3", "2024-01-01"),
            ("a.csv", 3, "5", "1", "30", "2024-01-01"),
            ("a.csv", 4, "6", "1", None, "2024-01-01"),
            ("a.csv", 5, "7", None, "9", "2024-01-01")]
    out = cleaning.ingest_orders(cleaning.typed_order_rows(_export(spark, rows))).collect()
    assert [(r.order_id, int(r.total_amount)) for r in out] == [(5, 30)]
    no_negative = cleaning.ingest_orders(cleaning.typed_order_rows(_export(spark, rows[1:]))).collect()
    assert sorted(r.order_id for r in no_negative) == [5, 6]


def test_upsert_never_matches_null_ids(spark):
    schema = "order_id bigint, total_amount decimal(18,2), order_date date, customer_id bigint"
    stored = spark.createDataFrame([(1, Decimal("1"), None, 1), (None, Decimal("2"), None, 1),
                                    (2, Decimal("3"), None, 1)], schema)
    updates = spark.createDataFrame([(2, None, None, 9), (None, Decimal("4"), None, 1)], schema)
    merged = sorted(((r.order_id or 0), r.total_amount, r.customer_id)
                    for r in cleaning.upsert_by_key(stored, updates, "order_id").collect())
    assert merged == [(0, Decimal("2.00"), 1), (0, Decimal("4.00"), 1), (1, Decimal("1.00"), 1), (2, None, 9)]


def test_duplicate_id_audits_count_versions_and_names(spark):
    rows = [("a.csv", 2, "1", "1", "5", "2024-01-01"), ("a.csv", 3, "1", "1", "5", "2024-01-01"),
            ("a.csv", 4, "2", "1", "5", "2024-01-01"), ("b.csv", 2, "2", "1", "-5", "2024-01-01"),
            ("a.csv", 5, None, None, None, None), ("a.csv", 6, "3", "1", "5", None)]
    got = {r.order_id: (r.lines, r.versions, r.first_file, r.first_line)
           for r in audits.duplicate_order_ids(cleaning.typed_order_rows(_export(spark, rows))).collect()}
    assert got == {1: (2, 1, "a.csv", 2), 2: (2, 2, "a.csv", 4), None: (1, 1, "a.csv", 5)}
    customers = spark.createDataFrame(
        [("c.csv", 2, "1", "Ann"), ("c.csv", 3, "1", "ANN"), ("c.csv", 4, "1", None),
         ("c.csv", 5, "2", "Bo"), ("c.csv", 6, None, "Cy")],
        "src_file string, src_line bigint, customer_id string, name string")
    got = {r.customer_id: (r.lines, r.names, r.kept_name)
           for r in audits.duplicate_customer_ids(cleaning.typed_customer_rows(customers)).collect()}
    assert got == {1: (3, 3, "Ann"), None: (1, 1, "Cy")}


def test_null_profile_counts_rows_with_any_null(spark):
    df = spark.createDataFrame([(1, None), (None, "x"), (3, "")], "a bigint, b string")
    got = {r.column_name: (r.null_count, r.has_nulls) for r in audits.null_profile({"t": df}).collect()}
    assert got == {"a": (1, True), "b": (1, True), "*": (2, True)}


def test_cleaning_report_is_one_pass_and_follows_the_sign_rule(spark):
    """Counts equal what the load itself drops, with and without a negative amount, and no join is planned."""
    customers = spark.createDataFrame([], "src_file string, src_line long, customer_id long, customer_name string")
    for amounts in ([5, None, 7, None, 9, -1], [5, None, 7, None, 9, 1]):
        lines = [("f", i, key, customer, amount, None) for i, (key, customer, amount) in enumerate(
            zip([1, 1, None, 2, None, 3], [7, 7, 7, None, 7, 7], amounts))]
        typed = spark.createDataFrame(
            lines, "src_file string, src_line long, order_id long, customer_id long, total_amount int, created_at timestamp_ntz")
        for rule in ("auto", "keep", "drop"):
            report = cleaning.cleaning_report(customers, typed, rule)
            assert "Join" not in report._jdf.queryExecution().executedPlan().toString()
            found = {row.reason: row.lines for row in report.collect()}
            assert sum(found.values()) == 6
            assert found["kept"] == cleaning.ingest_orders(typed, rule).count()
            assert found.get("negative_or_null_amount", 0) == 6 - cleaning.apply_sign_rule(typed, rule).count()
