"""Whole model workflows on made-up customers, with a validation gate that opens and one that stays shut."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators import models
from larder.plans import modeling


@pytest.fixture
def customers(spark, monkeypatch):
    """Sets the workflows' input: with ``noise`` the label is a coin toss, without it follows the number of orders."""
    def use(noise):
        label = F.pmod(F.xxhash64("id"), F.lit(2)) if noise else (F.col("id") % 4 > 1).cast("int")
        rows = spark.range(400).select(F.col("id").alias("customer_id"), (F.col("id") % 4).alias("total_orders"),
                                       (F.col("id") * 37 % 100).cast("double").alias("total_revenue"), label.cast("int").alias("label"))
        data = models.assign_split(rows).checkpoint()
        monkeypatch.setattr(modeling, "model_input", lambda *_: data)
        monkeypatch.setattr(modeling, "GRID", {"num_trees": (3,), "max_depth": (2, 4), "min_leaf": (1,)})
    return use


def values(frame):
    return {(row.step, row["item"], row.metric): row.value for row in frame.collect()}


@pytest.mark.parametrize("noise", [False, True])
def test_logistic_workflow(spark, customers, noise):
    customers(noise)
    found = values(modeling.logreg_workflow(spark, ""))
    steps = {step for step, *_ in found}
    assert {"coefficients", "accuracy_by_split", "cross_validation", "learning_curve", "regularization_comparison"} <= steps
    check_gate(found, steps, {"classification_report", "confusion_matrix"}, noise)
    assert (found.get(("accuracy_by_split", "test", "accuracy")) is None) is noise


@pytest.mark.parametrize("noise", [False, True])
def test_forest_workflow(spark, customers, noise):
    customers(noise)
    found = values(modeling.random_forest_workflow(spark, ""))
    steps = {step for step, *_ in found}
    assert sum(step == "grid_search" for step, *_ in found) == 2 and "best" in steps
    check_gate(found, steps, {"classification_report"}, noise)


def check_gate(found, steps, reports, shut):
    """Test scores appear only behind an open gate."""
    assert found["validation_gate", None, "passed"] == (0.0 if shut else 1.0)
    assert (found["validation_gate", None, "validation_accuracy"] >= 0.7) is not shut
    assert (found["validation_gate", None, "test_accuracy"] is None) is shut
    assert steps & reports == (set() if shut else reports)


def test_training_subsets_hold_their_fraction_of_each_label(spark):
    rows = spark.range(1, 1004).select(F.col("id").alias("customer_id"), (F.col("id") % 3 == 0).cast("int").alias("label"))
    dealt = models.deal_places(rows).toPandas()
    number = dealt.label.value_counts().to_dict()
    frame = spark.createDataFrame(dealt)
    for fold in range(5):
        inner = set()
        outside = dealt[dealt.place % 5 != fold]
        for fraction in (0.1, 0.325, 0.55, 0.775, 1.0):
            chosen = frame.where(models.training_subset(number, fold, fraction)).toPandas()
            assert inner <= set(chosen.customer_id) <= set(outside.customer_id)
            inner = set(chosen.customer_id)
            for label in (0, 1):
                assert abs((chosen.label == label).sum() - fraction * (outside.label == label).sum()) < 1
