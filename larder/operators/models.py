"""Repeat-customer classifiers with Spark MLlib.

* The training set is the feature table's two features and its label; the
  label is ``total_orders > 1`` while ``total_orders`` is a feature, so it
  leaks - kept on purpose, and the feature list is an argument.
* Splits, folds and nested subsets come from MD5 hashes of salted customer
  ids: reproducible, independent of partitioning, and computed row by row.
* Logistic regression minimises the summed log-loss plus |w|^2 / (2C) on raw
  features, solved exactly by Newton's method over Spark aggregates (MLlib's
  quasi-Newton solver stops short of the minimum when the loss is nearly flat
  along one weight, which the leaking label makes common).
* The random forest is MLlib's, seeded, with one of the two features tried
  at each split. Its settings are searched in ``forest_search``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = ("total_orders", "total_revenue")
MIN_TRAINING_ROWS = 100
HASH_RANGE = 1 << 20
ROWS_PER_PARTITION = 1_000_000


def require_rows(df: DataFrame, min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """``df`` itself, after checking it has at least ``min_rows`` rows (stops counting there)."""
    got = df.limit(min_rows).count()
    if got < min_rows:
        raise ValueError(f"training set has {got} rows; at least {min_rows} are required")
    return df


def training_columns(features: DataFrame, feature_cols=FEATURES, label: str = "repeat_customer") -> DataFrame:
    """customer_id, the features (revenue as double) and the label as ``label``."""
    cols = [F.col(c).cast("double").alias(c) if c == "total_revenue" else F.col(c) for c in feature_cols]
    return features.select("customer_id", *cols, F.col(label).cast("int").alias("label"))


def training_set(features: DataFrame, feature_cols=FEATURES, label: str = "repeat_customer",
                 min_rows: int = MIN_TRAINING_ROWS) -> DataFrame:
    """The model input; refuses to train on fewer than ``min_rows`` rows."""
    return require_rows(training_columns(features, feature_cols, label), min_rows)


def hash_unit(key: Column, salt: str) -> Column:
    """The first 32 bits of MD5('<salt>:<key>') as an unsigned integer (a bigint)."""
    digest = F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def assign_split(df: DataFrame, seed: int = 42, key: str = "customer_id",
                 train: int = 70, validation: int = 15) -> DataFrame:
    """Adds ``bucket`` (hash mod 100) and ``split``: train below 70, validation below 85, else test."""
    bucket = (hash_unit(F.col(key), str(seed)) % 100).cast("int")
    split = (F.when(bucket < train, F.lit("train"))
             .when(bucket < train + validation, F.lit("validation")).otherwise(F.lit("test")))
    return df.withColumn("bucket", bucket).withColumn("split", split)


def deal_places(df: DataFrame, salt: str = "fold", key: str = "customer_id", column: str = "place") -> DataFrame:
    """Numbers the rows of each label from 0 in the order of a salted hash of the key.

    They are numbered within ranges of the hash, after a count of the ranges before, so that no task sorts a whole label.
    """
    rows = df.withColumn("_hash", hash_unit(F.col(key), salt)).withColumn("_range", F.expr(f"_hash div {HASH_RANGE}"))
    before = Window.partitionBy("label").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("label", "_range").count()
              .select("label", "_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")))
    place = F.row_number().over(Window.partitionBy("label", "_range").orderBy("_hash", key)) - 1
    return (rows.withColumn("_place", place).join(F.broadcast(starts), ["label", "_range"])
            .withColumn(column, F.col("_start") + F.col("_place")).select(*df.columns, column))


def assign_fold(df: DataFrame, folds: int = 5, salt: str = "fold", key: str = "customer_id",
                column: str = "fold") -> DataFrame:
    """Adds a fold number 0..folds-1: the rows of a label are dealt out in turn, so their counts differ by at most one."""
    dealt = deal_places(df, salt, key, "_dealt")
    return dealt.withColumn(column, (F.col("_dealt") % folds).cast("int")).select(*df.columns, column)


def training_subset(label_rows: dict[int, int], fold: int, fraction: float, folds: int = 5) -> Column:
    """Picks ``fraction`` of each label's rows outside ``fold``, to within a row, from rows with a label and a dealt place.

    ``label_rows`` is the number of rows per label. The rows come in the order of their places, so smaller fractions lie
    inside larger ones.
    """
    place = F.col("place")
    rank = place - F.floor((place + (folds - 1 - fold)) / folds)
    chosen = F.lit(False)
    for label, rows in label_rows.items():
        outside = rows - (rows + folds - 1 - fold) // folds
        chosen = chosen | ((F.col("label") == label) & (rank < round(fraction * outside)))
    return (place % folds != fold) & chosen


def _assembled(df: DataFrame, feature_cols) -> DataFrame:
    return VectorAssembler(inputCols=list(feature_cols), outputCol="features").transform(
        df.withColumn("_label", F.col("label").cast("double")))


@dataclass(frozen=True)
class LogisticFit:
    intercept: float
    weights: tuple[float, ...]
    feature_cols: tuple[str, ...]
    rows: int
    c: float

    def coefficient_rows(self):
        return [("intercept", self.intercept)] + list(zip(self.feature_cols, self.weights))

    def probability(self) -> Column:
        """P(label = 1) = 1 / (1 + exp(-(b + w . x))) as a column expression."""
        z = F.lit(self.intercept)
        for name, w in zip(self.feature_cols, self.weights):
            z = z + F.lit(w) * F.col(name).cast("double")
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))

    def predict(self, df: DataFrame) -> DataFrame:
        """Adds probability and prediction (1 when probability > 0.5)."""
        p = self.probability()
        return df.withColumn("probability", p).withColumn("prediction", (p > 0.5).cast("int"))


def _softplus(z: Column) -> Column:
    """log(1 + exp(z)) without overflow."""
    return F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))


@dataclass(frozen=True)
class LogisticTask:
    """One model to fit: its name, the predicate picking its training rows, and C."""
    name: str
    rows: Column
    c: float = 1.0


def fit_logistic_many(df: DataFrame, tasks: list[LogisticTask], feature_cols=FEATURES,
                      max_iter: int = 100, tol: float = 1e-10) -> dict[str, LogisticFit]:
    """Fit several L2 logistic regressions on row subsets of ``df`` in lockstep.

    Each model minimises sum(log-loss) + |w|^2 / (2C) over its own rows, with
    an unpenalised intercept, on raw features - exactly, by Newton's method.

    Every row is paired with the ids of the models it trains (``explode``,
    inside the pass), and each Newton iteration is one pass: join the current weights (a table
    with one row per model, broadcast), then group by model id to sum the
    loss, gradient and Hessian (combined map-side). The plan is the same in
    every iteration - only the small weights table changes - so its
    generated code is compiled once. Fitting the 25 models of a learning
    curve costs one scan per iteration, and only small matrices reach the
    driver. Features are scaled by their standard deviation inside the
    solver; the penalty applies to the raw weights. The objective is strictly
    convex, so each minimum is unique.
    """
    import numpy as np

    spark = df.sparkSession
    cols = list(feature_cols)
    k = len(cols)
    m = len(tasks)
    stats = df.agg(*[F.stddev_pop(F.col(name).cast("double")).alias(f"s{j}") for j, name in enumerate(cols)]).first()
    scale = np.array([1.0] + [stats[f"s{j}"] or 1.0 for j in range(k)])
    scale[scale == 0] = 1.0
    ids = F.array(*[F.when(F.coalesce(t.rows, F.lit(False)), F.lit(i)) for i, t in enumerate(tasks)])
    # One compact row per input row (its model ids as an array) is kept; the
    # explode to (model, row) pairs happens inside each iteration's
    # aggregation stage, so the pairs are never materialised.
    compact = df.select(
        F.filter(ids, lambda v: v.isNotNull()).alias("tasks"),
        F.col("label").cast("double").alias("y"),
        *[(F.col(name).cast("double") / F.lit(float(scale[j + 1]))).alias(f"x{j + 1}")
          for j, name in enumerate(cols)]).persist()
    pairs = compact.select(F.explode("tasks").alias("task"), "y", *[f"x{j + 1}" for j in range(k)])
    try:
        xc = [F.lit(1.0)] + [F.col(f"x{a}") for a in range(1, k + 1)]
        weight_schema = "task int, " + ", ".join(f"w{a} double" for a in range(k + 1))
        z = sum((F.col(f"w{a}") * xc[a] for a in range(1, k + 1)), F.col("w0"))
        p = F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
        q = p * (F.lit(1.0) - p)
        sums = [F.count(F.lit(1)).alias("n"), F.sum(_softplus(z) - F.col("y") * z).alias("l")]
        sums += [F.sum((p - F.col("y")) * xc[a]).alias(f"g{a}") for a in range(k + 1)]
        sums += [F.sum(q * xc[a] * xc[b]).alias(f"h{a}_{b}") for a in range(k + 1) for b in range(a, k + 1)]
        penalties = [np.diag([0.0] + [1.0 / (t.c * scale[j + 1] ** 2) for j in range(k)]) for t in tasks]

        def evaluate(ws):
            weights = spark.createDataFrame([(i, *map(float, w)) for i, w in enumerate(ws)], weight_schema)
            got = {r["task"]: r for r in pairs.join(F.broadcast(weights), "task").groupBy("task").agg(*sums).collect()}
            out = []
            for i, w in enumerate(ws):
                r = got.get(i)
                if r is None:
                    raise ValueError(f"cannot fit {tasks[i].name} on an empty training set")
                pen = penalties[i]
                grad = np.array([r[f"g{a}"] for a in range(k + 1)]) + pen @ w
                hess = np.zeros((k + 1, k + 1))
                for a in range(k + 1):
                    for b in range(a, k + 1):
                        hess[a, b] = hess[b, a] = r[f"h{a}_{b}"]
                out.append((r["l"] + 0.5 * w @ pen @ w, grad, hess + pen, int(r["n"])))
            return out

        ws = [np.zeros(k + 1) for _ in tasks]
        state = evaluate(ws)
        # Start from the intercept-only fit: at w = 0 every p is 1/2, so the
        # intercept's gradient gives the label mean.
        for i, (_, g, _, n) in enumerate(state):
            mean = 0.5 - (g[0] / n)
            if 0.0 < mean < 1.0:
                ws[i][0] = float(np.log(mean / (1.0 - mean)))
        state = evaluate(ws)
        steps = [np.linalg.lstsq(h, g, rcond=None)[0] for _, g, h, _ in state]
        shrink = [1.0] * m
        done = [False] * m
        for _ in range(max_iter * 4):
            if all(done):
                break
            trials = [ws[i] if done[i] else ws[i] - shrink[i] * steps[i] for i in range(m)]
            trial_state = evaluate(trials)
            for i in range(m):
                if done[i]:
                    continue
                loss, t_loss = state[i][0], trial_state[i][0]
                if t_loss <= loss + 1e-12 * abs(loss) or shrink[i] < 1e-8:
                    moved = np.max(np.abs(trials[i] - ws[i]))
                    ws[i], state[i] = trials[i], trial_state[i]
                    done[i] = moved < tol * max(1.0, np.max(np.abs(ws[i])))
                    steps[i] = np.linalg.lstsq(state[i][2], state[i][1], rcond=None)[0]
                    shrink[i] = 1.0
                else:
                    shrink[i] /= 2
        if not all(done):
            raise RuntimeError(f"no minimum found for {', '.join(t.name for t, ok in zip(tasks, done) if not ok)}")
        fits = {}
        for i, t in enumerate(tasks):
            raw = ws[i] / scale
            fits[t.name] = LogisticFit(float(raw[0]), tuple(float(v) for v in raw[1:]), tuple(cols),
                                       state[i][3], t.c)
        return fits
    finally:
        compact.unpersist()


def fit_logistic(train: DataFrame, c: float = 1.0, feature_cols=FEATURES) -> LogisticFit:
    """One L2 logistic regression on all rows of ``train`` (see ``fit_logistic_many``)."""
    return fit_logistic_many(train, [LogisticTask("fit", F.lit(True), c)], feature_cols)["fit"]


def accuracies(df: DataFrame, checks: list[tuple[str, LogisticFit, Column]]) -> dict[str, tuple[int, float | None]]:
    """Rows and accuracy of each (name, fit, rows predicate), all in one aggregate."""
    aggs = []
    for i, (_, fit, rows) in enumerate(checks):
        on = F.coalesce(rows, F.lit(False))
        hit = (fit.probability() > 0.5).cast("int") == F.col("label")
        aggs += [F.count(F.when(on, F.lit(1))).alias(f"n{i}"), F.count(F.when(on & hit, F.lit(1))).alias(f"k{i}")]
    r = df.agg(*aggs).first()
    return {name: (int(r[f"n{i}"]), (r[f"k{i}"] / r[f"n{i}"]) if r[f"n{i}"] else None)
            for i, (name, _, _) in enumerate(checks)}


def random_forest(num_trees: int = 100, max_depth: int = 30, min_leaf: int = 1, seed: int = 42,
                  max_bins: int = 32) -> RandomForestClassifier:
    """A seeded forest: Gini impurity, bootstrap samples, one feature considered per split."""
    return RandomForestClassifier(featuresCol="features", labelCol="_label", predictionCol="_pred",
                                  numTrees=num_trees, maxDepth=max_depth, minInstancesPerNode=min_leaf,
                                  impurity="gini", featureSubsetStrategy="1", bootstrap=True,
                                  seed=seed, maxBins=max_bins)


def in_fixed_order(df: DataFrame, key: str = "customer_id") -> DataFrame:
    """The same rows in partitions and an order that depend only on the keys and the number of rows.

    A forest draws its bootstrap samples by partition and position.
    """
    partitions = max(8, -(-df.count() // ROWS_PER_PARTITION))
    return df.repartition(partitions, key).sortWithinPartitions(key)


def fit_forest(train: DataFrame, feature_cols=FEATURES, **params):
    """Fit a forest; the same rows and seed give the same trees however ``train`` is partitioned."""
    return random_forest(**params).fit(_assembled(in_fixed_order(train), feature_cols))


def predict_forest(model, df: DataFrame, feature_cols=FEATURES) -> DataFrame:
    out = model.transform(_assembled(df, feature_cols))
    return out.withColumn("prediction", F.col("_pred").cast("int")).drop("features", "_label", "_pred",
                                                                         "rawPrediction", "probability")
