"""Model jobs: SQL oracles for the split and the fixed-rule metrics; a NumPy
Newton solve for the logistic fit; laws for the fitted-model outputs.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import metrics, models
from larder.plans import modeling

JOBS = ["training_set", "split_train_val_test", "fixed_rule_confusion_matrix",
        "fixed_rule_classification_report", "fixed_rule_accuracy_by_split", "fixed_rule_validation_gate"]


def test_split_hash_matches_known_value(spark):
    df = spark.createDataFrame([(7,)], "customer_id bigint")
    assert df.select(models.hash_unit(F.col("customer_id"), "42")).first()[0] == 1409445407


def test_training_set_needs_100_rows(spark):
    few = spark.createDataFrame([(i, 1, 1.0, 0) for i in range(99)],
                                "customer_id bigint, total_orders int, total_revenue double, repeat_customer int")
    with pytest.raises(ValueError):
        models.training_set(few)


def _newton(x, y, c):
    w = np.zeros(x.shape[1])
    reg = np.diag([0.0] + [1.0 / c] * (x.shape[1] - 1))
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + reg, x.T @ (p - y) + reg @ w)
        w -= step
        if np.abs(step).max() < 1e-13:
            break
    return w


@pytest.mark.parametrize("c", [1.0, 0.1])
def test_logistic_matches_newton(spark, small_dir, c):
    data = modeling.model_input(spark, small_dir)
    train = data.where("split = 'train'")
    fit = models.fit_logistic(train, c)
    pdf = train.select("total_orders", "total_revenue", "label").toPandas()
    x = np.c_[np.ones(len(pdf)), pdf.total_orders.astype(float), pdf.total_revenue.astype(float)]
    want = _newton(x, pdf.label.to_numpy(float), c)
    got = np.array([fit.intercept, *fit.weights])
    assert got == pytest.approx(want, rel=1e-4, abs=1e-7)


def test_model_outputs_hang_together(spark, small_dir):
    coefs = {r.term: r.coefficient for r in modeling.logreg_coefficients(spark, small_dir).collect()}
    assert set(coefs) == {"intercept", "total_orders", "total_revenue"}
    pred = modeling.predict_repeat(spark, small_dir)
    data = modeling.model_input(spark, small_dir)
    assert pred.count() == data.count()
    row = pred.join(data, ["customer_id", "split"]).first()
    z = coefs["intercept"] + coefs["total_orders"] * row.total_orders + coefs["total_revenue"] * row.total_revenue
    assert row.probability == pytest.approx(1 / (1 + np.exp(-z)))
    assert row.prediction == int(row.probability > 0.5)
    by_split = {r.split: r for r in modeling.accuracy_by_split(spark, small_dir).collect()}
    sizes = {r.split: r["count"] for r in data.groupBy("split").count().collect()}
    assert {k: v.rows for k, v in by_split.items()} == sizes
    gate = modeling.validation_gate(spark, small_dir).first()
    assert gate.passed == (gate.validation_accuracy >= 0.7)
    assert (gate.test_accuracy is not None) == gate.passed
    cm = modeling.confusion_matrix(spark, small_dir).collect()
    report = modeling.classification_report(spark, small_dir).collect()
    if gate.passed:
        test_labels = {r.label: r["count"] for r in data.where("split = 'test'").groupBy("label").count().collect()}
        assert len(cm) == 4
        for label in (0, 1):
            assert sum(r["count"] for r in cm if r.label == label) == test_labels.get(label, 0)
        assert {r["class"] for r in report} == {"0", "1", "accuracy", "macro avg", "weighted avg"}
    else:
        assert cm == [] and report == []


def test_metric_jobs_on_a_known_case(spark):
    # label, prediction pairs: 3 TN, 1 FP, 2 FN, 4 TP.
    rows = [(0, 0)] * 3 + [(0, 1)] + [(1, 0)] * 2 + [(1, 1)] * 4
    df = spark.createDataFrame(rows, "label int, prediction int")
    rep = {r["class"]: r for r in metrics.classification_report(df).collect()}
    assert rep["1"].precision == pytest.approx(0.8) and rep["1"].recall == pytest.approx(4 / 6)
    assert rep["0"].precision == pytest.approx(0.6) and rep["0"].support == 4
    assert rep["accuracy"].f1 == pytest.approx(0.7) and rep["accuracy"].precision is None
    assert rep["weighted avg"].recall == pytest.approx(0.7)
    empty = metrics.classification_report(df.limit(0)).collect()
    assert all(r.f1 == 0.0 for r in empty if r["class"] != "accuracy")


def test_cross_validation_and_curve(spark, small_dir):
    cv = {r.fold: r for r in modeling.cross_validation(spark, small_dir).collect()}
    assert set(cv) == {"1", "2", "3", "4", "5", "mean"}
    assert sum(cv[str(k)].rows for k in range(1, 6)) == cv["mean"].rows
    assert cv["mean"].accuracy == pytest.approx(sum(cv[str(k)].accuracy for k in range(1, 6)) / 5)
    curve = modeling.learning_curve(spark, small_dir).orderBy("fraction").collect()
    assert [r.fraction for r in curve] == [0.1, 0.325, 0.55, 0.775, 1.0]
    sizes = [r.train_size for r in curve]
    assert sizes == sorted(sizes) and sizes[-1] == pytest.approx(cv["mean"].rows * 4 / 5, rel=0.05)
    reg = modeling.regularization_comparison(spark, small_dir).collect()
    assert sorted(r.c for r in reg) == [0.1, 1.0]


def test_forest_is_repeatable(spark, small_dir):
    a = modeling.random_forest_fit(spark, small_dir).orderBy("customer_id").collect()
    b = modeling.random_forest_fit(spark, small_dir).orderBy("customer_id").collect()
    assert a == b and len(a) == modeling.model_input(spark, small_dir).count()


def test_grid_search_marks_one_best(spark, small_dir):
    data = modeling.model_input(spark, small_dir)
    result = modeling.grid_search_forest(data, grid={"num_trees": (5, 10), "max_depth": (3,), "min_leaf": (1, 2)})
    assert len(result.grid) == 4 and sum(r[4] for r in result.grid) == 1
    best = max(result.grid, key=lambda r: (r[3], -r[0], -r[1], -r[2]))
    assert best[4]
