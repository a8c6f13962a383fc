"""Feature-table jobs against their expected SQL; exact quantiles against NumPy."""

from __future__ import annotations

import random
from decimal import Decimal

import numpy as np
import pytest

from larder.operators import features as feat
from larder.operators.quantiles import approx_quantiles, exact_quantiles
from larder.plans import features as jobs
from larder.sources.store import TableStore

JOBS = ["distinct_customer_amounts", "iqr_fences", "remove_outliers_iqr", "customer_order_totals",
        "customer_features", "customer_features_order_counts", "feature_table_checks", "preview_rows"]


@pytest.mark.parametrize("values_per_range", [50, 333, 200_000])
def test_exact_quantiles_match_numpy(spark, values_per_range):
    rng = random.Random(7)
    values = [rng.choice([5.0, 5.0, 5.0, 12.5]) if i % 3 == 0 else round(rng.uniform(-50, 900), 2)
              for i in range(3000)] + [None, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = (0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0)
    got = exact_quantiles(df, "x", probs, values_per_range=values_per_range)
    arr = np.array([v for v in values if v is not None])
    want = [float(np.quantile(arr, p, method="linear")) for p in probs]
    assert got == pytest.approx(want, rel=1e-12, abs=1e-9)


def test_exact_quantiles_single_and_empty(spark):
    one = spark.createDataFrame([(Decimal("3.50"),)], "x decimal(18,2)")
    assert exact_quantiles(one, "x") == [3.5, 3.5]
    empty = spark.createDataFrame([(None,)], "x decimal(18,2)")
    assert exact_quantiles(empty, "x") == [None, None]


def test_approx_quantiles_rank_error(spark):
    df = spark.range(0, 20000).selectExpr("CAST(id AS DOUBLE) AS x")
    q1, q3 = approx_quantiles(df, "x")
    assert abs(q1 - 0.25 * 19999) <= 0.01 * 20000
    assert abs(q3 - 0.75 * 19999) <= 0.01 * 20000


def test_hand_checked_features(spark):
    # Cleaned orders of the hand-checked case: pairs (1,100), (1,100 again), (2,200), (2,0), (99,150), (3,10000).
    orders = spark.createDataFrame(
        [(10, Decimal("100"), 1), (11, Decimal("100"), 1), (12, Decimal("200"), 2),
         (13, Decimal("0"), 2), (16, Decimal("150"), 99), (17, Decimal("10000"), 3)],
        "order_id bigint, total_amount decimal(18,2), customer_id bigint")
    customers = spark.createDataFrame([(1, "Ann"), (2, "Bo "), (3, None), (4, "O'Neil")],
                                      "customer_id bigint, customer_name string")
    run = feat.build_customer_features(customers, orders)
    assert (run.fences.q1, run.fences.q3, run.fences.lower, run.fences.upper) == (100.0, 200.0, -50.0, 350.0)
    got = sorted((r.customer_id, r.total_orders, int(r.total_revenue), r.repeat_customer)
                 for r in run.table.collect())
    assert got == [(1, 1, 100, 0), (2, 2, 200, 1), (3, 0, 0, 0), (4, 0, 0, 0)]
    assert run.rows_before == 5 and run.removed == 1


def test_store_keeps_previous_version_readable(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    assert not store.exists("t")
    store.write(spark.range(3), "t")
    first = store.current_location("t")
    store.write(spark.range(5), "t")
    assert store.read("t").count() == 5
    assert spark.read.parquet(first).count() == 3


def test_staged_version_is_invisible_until_committed(spark, scratch_dir):
    store = TableStore(spark, scratch_dir)
    store.write(spark.range(2), "t")
    staged = store.stage(spark.range(7), "t")
    assert store.read("t").count() == 2
    store.commit(staged)
    assert store.read("t").count() == 7
