"""The forecast of returning customers: its features, its model's minimum and its refusals."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from larder.operators import models
from larder.plans import forecast
from larder.sources.store import TableStore
from larder.sources.tables import stored_customers, stored_orders

ORDERS = "order_id long, total_amount decimal(18,2), order_date date, customer_id long"


def test_features_know_nothing_of_the_day_itself(spark):
    day = dt.date(2024, 1, 1)
    orders = spark.createDataFrame([
        (1, Decimal(5), dt.date(2023, 12, 31), 1), (2, None, dt.date(2023, 12, 1), 1), (3, Decimal(7), day, 1),
        (4, Decimal(5), dt.date(2023, 1, 1), 2), (5, Decimal(5), dt.date(2024, 3, 31), 2),
        (6, Decimal(5), day, 3), (7, Decimal(5), None, 4), (8, Decimal(5), dt.date(2023, 1, 1), 9)], ORDERS)
    customers = spark.createDataFrame([(i, "x") for i in (1, 2, 3, 4)], "customer_id long, customer_name string")
    got = forecast.features_as_of(orders, customers, day).orderBy("customer_id").collect()
    assert [tuple(row) for row in got] == [(1, 2, Decimal("5.00"), 1, 1), (2, 1, Decimal("5.00"), 365, 0)]


def test_model_is_at_the_minimum_and_its_accuracy_is_stored(spark, small_dir, scratch_dir):
    store = TableStore(spark, scratch_dir)
    got = forecast.returning_customer_forecast(spark, small_dir, store).toPandas()
    assert got["probability"].between(0, 1).all() and got["customer_id"].is_unique
    accuracy = store.read("returning_customer_accuracy").first()
    assert accuracy["train"] > 0.5 and (accuracy["test"] is None) == (accuracy["validation"] < 0.7)

    known = models.assign_split(forecast.features_as_of(
        stored_orders(spark, small_dir), stored_customers(spark, small_dir), forecast.TRAINING_DAY))
    rows = known.where("split = 'train'").toPandas()
    x = np.column_stack([np.ones(len(rows)), rows[list(forecast.FEATURES)].astype(float)])
    later = got[list(forecast.FEATURES)].astype(float).to_numpy()
    odds = np.log(got["probability"] / (1 - got["probability"])).to_numpy()
    sure = np.abs(odds) < 15
    weights = np.linalg.lstsq(np.column_stack([np.ones(sure.sum()), later[sure]]), odds[sure], rcond=None)[0]
    slope = x.T @ (1 / (1 + np.exp(-x @ weights)) - rows["label"]) + np.append(0, weights[1:])
    assert np.all(np.abs(slope) < 1e-5 * np.abs(x).sum(axis=0))


def test_too_few_customers_are_refused(spark, odd_dir, scratch_dir, monkeypatch):
    monkeypatch.setattr(forecast, "TRAINING_DAY", dt.date(2000, 1, 1))
    with pytest.raises(ValueError, match="at least 100"):
        forecast.returning_customer_forecast(spark, odd_dir, TableStore(spark, scratch_dir))


def test_backtest_counts_and_first_model(spark, small_dir):
    got = forecast.forecast_backtest(spark, small_dir).orderBy("as_of").collect()
    assert [row.as_of.isoformat() for row in got] == ["2022-07-01", "2022-10-01", "2023-01-01", "2023-04-01", "2023-07-01",
                                                      "2023-10-01", "2024-01-01"]
    orders, customers = stored_orders(spark, small_dir), stored_customers(spark, small_dir)
    for row in (got[0], got[-1]):
        before = forecast.quarter_starts(row.as_of, row.as_of)[0]
        known = forecast.features_as_of(orders, customers, row.as_of).toPandas()
        train = forecast.features_as_of(orders, customers, before).checkpoint()
        assert (row.customers, row.returned) == (len(known), known["label"].sum())
        labels = train.toPandas()["label"]
        assert row.baseline_accuracy == pytest.approx((known["label"] == int(labels.mean() > 0.5)).mean())
        if len(labels) >= 100 and labels.nunique() == 2:
            fit = models.fit_logistic(train, feature_cols=forecast.FEATURES)
            odds = fit.intercept + known[list(forecast.FEATURES)].astype(float).to_numpy() @ fit.weights
            assert row.expected == pytest.approx((1 / (1 + np.exp(-odds))).sum(), rel=1e-6)
            assert row.accuracy == pytest.approx(((odds > 0) == known["label"]).mean())
