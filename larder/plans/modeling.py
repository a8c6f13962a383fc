"""Repeat-customer model jobs: training set, split, metric jobs on a fixed
revenue rule (an exact oracle for the metric code), logistic regression and
random forest workflows.

The training set is built once per job and checkpointed to the shared
checkpoint folder, so the many fits of a workflow read a materialised table
instead of re-running the feature job, and survive a lost executor.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import forest_search, metrics, models
from larder.plans.features import features_frame

FIXED_RULE_REVENUE = 10000
GATE = 0.7
C_VALUES = (1.0, 0.1)
CURVE_FRACTIONS = (0.1, 0.325, 0.55, 0.775, 1.0)
GRID = {"num_trees": (50, 100, 200), "max_depth": (10, 20, 30), "min_leaf": (1, 2, 4)}


def model_input(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training set with its split, materialised once: customer_id, features, label, bucket, split."""
    base = models.training_columns(features_frame(spark, tables_dir))
    return models.require_rows(models.assign_split(base).checkpoint(eager=True))


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.training_set(features_frame(spark, tables_dir))


def split_train_val_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.assign_split(training_set(spark, tables_dir)).select("customer_id", "bucket", "split")


# Fixed revenue rule ------------------------------------------------------------------------------

def fixed_rule_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = model_input(spark, tables_dir)
    return data.withColumn("prediction", (F.col("total_revenue") > FIXED_RULE_REVENUE).cast("int"))


def fixed_rule_confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.confusion_matrix(fixed_rule_predictions(spark, tables_dir))


def fixed_rule_classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.classification_report(fixed_rule_predictions(spark, tables_dir))


def fixed_rule_accuracy_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.accuracy_by_split(fixed_rule_predictions(spark, tables_dir))


def fixed_rule_validation_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.validation_gate(fixed_rule_accuracy_by_split(spark, tables_dir), GATE)


# Logistic regression ----------------------------------------------------------------------------

def _train(data: DataFrame) -> DataFrame:
    return data.where(F.col("split") == "train")


def _fitted(spark, tables_dir, c=1.0):
    data = model_input(spark, tables_dir)
    return data, models.fit_logistic(_train(data), c)


def logreg_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    _, fit = _fitted(spark, tables_dir)
    return spark.createDataFrame(fit.coefficient_rows(), "term string, coefficient double")


def predict_repeat(spark: SparkSession, tables_dir: str) -> DataFrame:
    data, fit = _fitted(spark, tables_dir)
    return fit.predict(data).select("customer_id", "split", "probability", "prediction")


def accuracy_by_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    data, fit = _fitted(spark, tables_dir)
    return metrics.accuracy_by_split(fit.predict(data))


@dataclass
class GateResult:
    validation_accuracy: float | None
    passed: bool
    test_accuracy: float | None

    def frame(self, spark):
        return spark.createDataFrame([(self.validation_accuracy, self.passed, self.test_accuracy)],
                                     "validation_accuracy double, passed boolean, test_accuracy double")


def gate(scored: DataFrame, threshold: float = GATE) -> GateResult:
    """Score validation; score test only when validation accuracy reaches ``threshold``."""
    val = metrics.accuracy(scored.where(F.col("split") == "validation"))
    passed = val is not None and val >= threshold
    test = metrics.accuracy(scored.where(F.col("split") == "test")) if passed else None
    return GateResult(val, passed, test)


def validation_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    data, fit = _fitted(spark, tables_dir)
    return gate(fit.predict(data)).frame(spark)


def _test_report(spark, tables_dir, report):
    data, fit = _fitted(spark, tables_dir)
    scored = fit.predict(data)
    test = scored.where(F.col("split") == "test")
    out = report(test)
    if gate(scored).passed:
        return out
    return out.limit(0)


def classification_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split report of the fitted model; no rows when the validation gate fails."""
    return _test_report(spark, tables_dir, metrics.classification_report)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-split confusion matrix of the fitted model; no rows when the gate fails."""
    return _test_report(spark, tables_dir, metrics.confusion_matrix)


def cross_validate_logistic(data: DataFrame, folds: int = 5, c: float = 1.0):
    """Per-fold (fold, rows, accuracy): each fold scored by a fit on the other folds.

    The five fits run in lockstep over one scan per Newton iteration.
    """
    data = models.assign_fold(data, folds).checkpoint()
    fold = F.col("fold")
    fits = models.fit_logistic_many(data, [models.LogisticTask(str(k), fold != k, c) for k in range(folds)])
    scores = models.accuracies(data, [(str(k), fits[str(k)], fold == k) for k in range(folds)])
    return [(str(k + 1), *scores[str(k)]) for k in range(folds)]


def cross_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five-fold cross-validated accuracy over all customers, and the mean."""
    data = model_input(spark, tables_dir)
    rows = cross_validate_logistic(data)
    accs = [a for _, _, a in rows if a is not None]
    rows.append(("mean", sum(n for _, n, _ in rows), sum(accs) / len(accs) if accs else None))
    return spark.createDataFrame(rows, "fold string, rows bigint, accuracy double")


def learning_curve_rows(data: DataFrame, fractions=CURVE_FRACTIONS, folds: int = 5, c: float = 1.0):
    """Per fraction: mean training rows, mean train accuracy and mean held-out accuracy.

    Subsets are nested (a row in the 10% subset is in every larger one) and hold their fraction of each label; all
    25 fits share each Newton iteration's scan.
    """
    data = models.deal_places(data).checkpoint()
    fold = F.col("place") % folds
    label_rows = {row.label: row["count"] for row in data.groupBy("label").count().collect()}
    tasks = [models.LogisticTask(f"{f}:{k}", models.training_subset(label_rows, k, f, folds), c)
             for f in fractions for k in range(folds)]
    fits = models.fit_logistic_many(data, tasks)
    checks = []
    for t in tasks:
        k = int(t.name.split(":")[1])
        checks += [(f"train:{t.name}", fits[t.name], t.rows), (f"val:{t.name}", fits[t.name], fold == k)]
    scores = models.accuracies(data, checks)
    out = []
    for f in fractions:
        names = [f"{f}:{k}" for k in range(folds)]
        sizes = [fits[n].rows for n in names]
        train_acc = [scores[f"train:{n}"][1] for n in names]
        val_acc = [scores[f"val:{n}"][1] for n in names]
        out.append((float(f), sum(sizes) / folds, sum(train_acc) / folds, sum(val_acc) / folds))
    return out


def learning_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean train and validation accuracy at five nested training-set sizes."""
    rows = learning_curve_rows(model_input(spark, tables_dir))
    return spark.createDataFrame(rows, "fraction double, train_size double, train_accuracy double, "
                                       "validation_accuracy double")


def regularization_rows(data: DataFrame, c_values=C_VALUES):
    """(C, train accuracy, validation accuracy) for fits on the train split at each C."""
    split = F.col("split")
    fits = models.fit_logistic_many(data, [models.LogisticTask(str(c), split == "train", c) for c in c_values])
    checks = []
    for c in c_values:
        checks += [(f"train:{c}", fits[str(c)], split == "train"), (f"val:{c}", fits[str(c)], split == "validation")]
    scores = models.accuracies(data, checks)
    return [(float(c), scores[f"train:{c}"][1], scores[f"val:{c}"][1]) for c in c_values]


def regularization_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and validation accuracy at C = 1.0 and at the ten times stronger C = 0.1."""
    rows = regularization_rows(model_input(spark, tables_dir))
    return spark.createDataFrame(rows, "c double, train_accuracy double, validation_accuracy double")


def logreg_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guard, split, fit, gate, test report, cross-validation, learning curve,
    penalty comparison and coefficients in one run, as one long table:
    (step, item, metric, value).
    """
    data = model_input(spark, tables_dir)
    fit = models.fit_logistic(_train(data), 1.0)
    scored = fit.predict(data).checkpoint(eager=True)
    rows = [("coefficients", term, "coefficient", v) for term, v in fit.coefficient_rows()]
    g = gate(scored)
    reported = scored if g.passed else scored.where("split <> 'test'")
    for r in metrics.accuracy_by_split(reported).collect():
        rows.append(("accuracy_by_split", r.split, "accuracy", r.accuracy))
    rows += [("validation_gate", None, "validation_accuracy", g.validation_accuracy),
             ("validation_gate", None, "passed", float(g.passed)),
             ("validation_gate", None, "test_accuracy", g.test_accuracy)]
    if g.passed:
        test = scored.where(F.col("split") == "test")
        for r in metrics.classification_report(test).collect():
            rows += [("classification_report", r["class"], m, r[m] if m != "support" else float(r[m]))
                     for m in ("precision", "recall", "f1", "support")]
        for r in metrics.confusion_matrix(test).collect():
            rows.append(("confusion_matrix", f"{r.label}:{r.prediction}", "count", float(r["count"])))
    cv = cross_validate_logistic(data)
    rows += [("cross_validation", fold, "accuracy", a) for fold, _, a in cv]
    rows.append(("cross_validation", "mean", "accuracy", sum(a for _, _, a in cv) / len(cv)))
    for f, size, tr, va in learning_curve_rows(data):
        rows += [("learning_curve", str(f), "train_size", size), ("learning_curve", str(f), "train_accuracy", tr),
                 ("learning_curve", str(f), "validation_accuracy", va)]
    for c, tr, va in regularization_rows(data):
        rows += [("regularization_comparison", str(c), "train_accuracy", tr),
                 ("regularization_comparison", str(c), "validation_accuracy", va)]
    return spark.createDataFrame(rows, "step string, item string, metric string, value double")


# Random forest ----------------------------------------------------------------------------------

def random_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A seeded 100-tree forest fitted on the train split; a prediction for every customer."""
    data = model_input(spark, tables_dir)
    model = models.fit_forest(_train(data), num_trees=100, max_depth=30, min_leaf=1)
    return models.predict_forest(model, data).select("customer_id", "split", "prediction")


@dataclass
class GridResult:
    grid: list[tuple[int, int, int, float, bool]]
    best: tuple[int, int, int]
    model: object
    gate: GateResult


def grid_search_forest(data: DataFrame, grid=None, folds: int = 5) -> GridResult:
    """Five-fold search over the forest settings on the train split, then a refit of the best.

    The best setting has the highest mean accuracy; ties go to fewer trees,
    then smaller depth, then smaller leaves. It is refitted on the whole
    train split, scored on validation, and on test only if validation passes. The settings default to GRID.
    """
    grid = grid or GRID
    train = models.assign_fold(_train(data), folds).checkpoint(eager=True)
    scores = forest_search.accuracies(train, grid, models.FEATURES, folds)
    best = min(scores, key=lambda setting: (-scores[setting], setting))
    rows = [(*setting, scores[setting], setting == best) for setting in sorted(scores)]
    n, d, leaf = best
    model = models.fit_forest(_train(data), num_trees=n, max_depth=d, min_leaf=leaf)
    scored = models.predict_forest(model, data)
    return GridResult(rows, best, model, gate(scored))


def random_forest_grid_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    result = grid_search_forest(model_input(spark, tables_dir))
    return spark.createDataFrame(result.grid, "num_trees int, max_depth int, min_leaf int, "
                                              "cv_accuracy double, is_best boolean")


def random_forest_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guard, split, grid search, refit of the best setting, validation gate and
    test report in one run, as one long table: (step, item, metric, value).
    """
    data = model_input(spark, tables_dir)
    result = grid_search_forest(data)
    rows = [("grid_search", f"{n}:{d}:{leaf}", "cv_accuracy", acc) for n, d, leaf, acc, _ in result.grid]
    rows.append(("best", ":".join(map(str, result.best)), "cv_accuracy",
                 max(acc for *_, acc, best in result.grid if best)))
    g = result.gate
    rows += [("validation_gate", None, "validation_accuracy", g.validation_accuracy),
             ("validation_gate", None, "passed", float(g.passed)),
             ("validation_gate", None, "test_accuracy", g.test_accuracy)]
    if g.passed:
        test = models.predict_forest(result.model, data.where(F.col("split") == "test"))
        for r in metrics.classification_report(test).collect():
            rows += [("classification_report", r["class"], m, r[m] if m != "support" else float(r[m]))
                     for m in ("precision", "recall", "f1", "support")]
    return spark.createDataFrame(rows, "step string, item string, metric string, value double")
