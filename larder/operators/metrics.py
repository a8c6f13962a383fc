"""Classification metrics as DataFrames.

Each metric is one aggregate of conditional counts, then unpivoted with
``stack``: no join against a grid of classes, no collect.
"""

from __future__ import annotations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPLITS = ("train", "validation", "test")


def _count(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _ratio(a: Column, b: Column) -> Column:
    """a / b as a double, 0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def confusion_counts(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row with tn, fp, fn, tp."""
    y, p = F.col(label), F.col(prediction)
    return pred.agg(_count((y == 0) & (p == 0)).alias("tn"), _count((y == 0) & (p == 1)).alias("fp"),
                    _count((y == 1) & (p == 0)).alias("fn"), _count((y == 1) & (p == 1)).alias("tp"))


def confusion_matrix(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts per (label, prediction) in {0,1} x {0,1}; always four rows."""
    return confusion_counts(pred, label, prediction).selectExpr(
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (label, prediction, count)"
    ).select(F.col("label").cast("int"), F.col("prediction").cast("int"), F.col("count").cast("bigint"))


def classification_report(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted averages.

    Any 0/0 is 0. Five rows: '0', '1', 'accuracy', 'macro avg', 'weighted avg'.
    """
    c = confusion_counts(pred, label, prediction)
    tn, fp, fn, tp = F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp")
    total = tn + fp + fn + tp
    p0, r0 = _ratio(tn, tn + fn), _ratio(tn, tn + fp)
    p1, r1 = _ratio(tp, tp + fp), _ratio(tp, tp + fn)
    s0, s1 = tn + fp, tp + fn
    m = c.select(
        p0.alias("p0"), r0.alias("r0"), _ratio(2 * p0 * r0, p0 + r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), _ratio(2 * p1 * r1, p1 + r1).alias("f1"), s1.alias("s1"),
        _ratio(tn + tp, total).alias("acc"), total.alias("n"))
    return m.selectExpr(
        "stack(5,"
        " '0', p0, r0, f0, s0,"
        " '1', p1, r1, f1, s1,"
        " 'accuracy', CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), acc, n,"
        " 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n,"
        " 'weighted avg', coalesce(try_divide(p0 * s0 + p1 * s1, n), 0D),"
        "   coalesce(try_divide(r0 * s0 + r1 * s1, n), 0D), coalesce(try_divide(f0 * s0 + f1 * s1, n), 0D), n"
        ") AS (class, precision, recall, f1, support)"
    ).select("class", F.col("precision").cast("double"), F.col("recall").cast("double"),
             F.col("f1").cast("double"), F.col("support").cast("bigint"))


def accuracy_by_split(pred: DataFrame, label: str = "label", prediction: str = "prediction",
                      split: str = "split") -> DataFrame:
    """Rows and accuracy per split; every split appears, accuracy null when it is empty."""
    aggs = []
    for i, name in enumerate(SPLITS):
        in_split = F.col(split) == name
        aggs += [_count(in_split).alias(f"n{i}"),
                 _count(in_split & (F.col(label) == F.col(prediction))).alias(f"k{i}")]
    stack = ", ".join(f"'{name}', n{i}, try_divide(CAST(k{i} AS DOUBLE), n{i})" for i, name in enumerate(SPLITS))
    return pred.agg(*aggs).selectExpr(f"stack({len(SPLITS)}, {stack}) AS (split, rows, accuracy)").select(
        "split", F.col("rows").cast("bigint"), F.col("accuracy").cast("double"))


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction") -> float | None:
    row = pred.agg(F.count(F.lit(1)).alias("n"),
                   _count(F.col(label) == F.col(prediction)).alias("k")).first()
    return None if not row["n"] else row["k"] / row["n"]


def validation_gate(by_split: DataFrame, threshold: float = 0.7) -> DataFrame:
    """One row: validation accuracy, whether it reaches ``threshold``, and test accuracy if so."""
    wide = by_split.agg(
        F.max(F.when(F.col("split") == "validation", F.col("accuracy"))).alias("validation_accuracy"),
        F.max(F.when(F.col("split") == "test", F.col("accuracy"))).alias("_test"))
    passed = F.coalesce(F.col("validation_accuracy") >= F.lit(threshold), F.lit(False))
    return wide.select("validation_accuracy", passed.alias("passed"),
                       F.when(passed, F.col("_test")).alias("test_accuracy"))


def area_under_roc(scored: DataFrame, label: str = "label", score: str = "probability") -> float | None:
    """The share of pairs of a row with label 1 and one with 0 where the first scores higher, equal scores counting half.

    Null without such a pair. Every distinct score is a threshold, so the result is exact.
    """
    if scored.select(label).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(labelCol=label, rawPredictionCol=score, numBins=0).evaluate(scored)
