"""Cross-validated accuracy of many random-forest settings, from one count of the rows.

A forest that cuts every feature at up to 32 values can't tell rows apart that lie between the same cuts. So the rows are
counted once per cell between the cuts, fold and label, and all trees are grown on these counts. Their number depends on the
features and not on the rows. Nothing is lost by it: a bootstrap draws each row a Poisson(1) number of times, and for n
equal rows together that is a Poisson(n) number.

The trees follow MLlib's rules: Gini impurity, one random feature per split, leaves of at least ``min_leaf`` drawn rows, and
sibling leaves of the same class merged.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_CUTS = 32


def cuts(df: DataFrame, feature: str) -> list[float]:
    """The values at which trees may cut ``feature``: all of them if there are few, else evenly spaced quantiles."""
    value = F.col(feature).cast("double")
    found = [line[0] for line in df.select(value).distinct().limit(MAX_CUTS + 1).collect()]
    if len(found) > MAX_CUTS:
        found = df.agg(F.percentile_approx(value, [i / MAX_CUTS for i in range(1, MAX_CUTS)], 10_000)).first()[0]
    return sorted(set(found))


def count_cells(df: DataFrame, feature_cols, folds: int) -> np.ndarray:
    """Rows per fold, cell and label (0 or 1), as an array with an axis for the fold, each feature and the label."""
    edges = [cuts(df, name) for name in feature_cols]
    bins = [f"_bin{i}" for i in range(len(edges))]
    placed = Bucketizer(splitsArray=[[-math.inf, *e, math.inf] for e in edges], inputCols=list(feature_cols),
                        outputCols=bins).transform(df)
    cells = np.zeros((folds, *(len(e) + 1 for e in edges), 2), dtype=np.int64)
    for *cell, rows in placed.groupBy("fold", *(F.col(b).cast("int") for b in bins), "label").count().collect():
        cells[tuple(cell)] = rows
    return cells


def tree_shares(rows: np.ndarray, max_depth: int, min_leaf: int, rng: np.random.Generator) -> np.ndarray:
    """The class shares that one tree, grown on a bootstrap sample of the counted ``rows``, gives each cell."""
    drawn = rng.poisson(rows)
    shares = np.zeros(rows.shape)
    features = range(rows.ndim - 1)

    def grow(box: tuple[slice, ...], depth: int) -> int | None:
        """Fills the cells of ``box``; the class if they became one leaf."""
        inside = drawn[box]
        feature = int(rng.integers(len(features)))
        along = inside.sum(axis=tuple(f for f in features if f != feature))
        left = along.cumsum(axis=0)
        total, left = left[-1], left[:-1]
        cut = best_cut(left, total, min_leaf) if depth < max_depth and total.all() else None
        if cut is not None:
            start = box[feature].start
            middle = start + cut + 1
            halves = [grow((*box[:feature], part, *box[feature + 1:]), depth + 1)
                      for part in (slice(start, middle), slice(middle, box[feature].stop))]
            if halves[0] is None or halves[0] != halves[1]:
                return None
        shares[box] = total / max(total.sum(), 1)
        return int(total[1] > total[0])

    grow(tuple(slice(0, size) for size in rows.shape[:-1]), 0)
    return shares


def best_cut(left: np.ndarray, total: np.ndarray, min_leaf: int) -> int | None:
    """The place after which to cut so that Gini impurity falls most; None if no allowed cut lowers it."""
    right = total - left
    n_left, n_right = left.sum(axis=1), right.sum(axis=1)
    allowed = np.flatnonzero((n_left >= min_leaf) & (n_right >= min_leaf))
    if not len(allowed):
        return None
    # Rows times Gini impurity of two classes is 2ab / (a + b).
    impurity = (left[allowed].prod(axis=1) / n_left[allowed] + right[allowed].prod(axis=1) / n_right[allowed])
    best = int(impurity.argmin())
    return int(allowed[best]) if impurity[best] < total.prod() / total.sum() * (1 - 1e-12) else None


def accuracies(df: DataFrame, grid: dict[str, tuple], feature_cols, folds: int, seed: int = 42) -> dict[tuple, float]:
    """Mean accuracy over the folds of each (num_trees, max_depth, min_leaf) in ``grid``.

    ``df`` has the features, label and fold. A task grows the forest of one fold, depth and leaf size. Tree i is the same in forests
    of any size, so the smaller forests are scored on the way to the largest.
    """
    cells = count_cells(df, feature_cols, folds)
    tasks = [(fold, depth, leaf) for fold in range(folds) for depth in grid["max_depth"] for leaf in grid["min_leaf"]]
    sizes = set(grid["num_trees"])

    def score(batches):
        for batch in batches:
            for fold, depth, leaf in (tasks[i] for i in batch["id"]):
                held_out = cells[fold]
                learned = cells.sum(axis=0) - held_out
                votes = np.zeros(held_out.shape)
                lines = []
                for tree in range(max(sizes)):
                    votes += tree_shares(learned, depth, leaf, np.random.default_rng([seed, fold, tree]))
                    if tree + 1 in sizes:
                        right = np.where(votes[..., 1] > votes[..., 0], held_out[..., 1], held_out[..., 0]).sum()
                        lines.append((tree + 1, depth, leaf, fold, right / held_out.sum()))
                yield pd.DataFrame(lines, columns=["num_trees", "max_depth", "min_leaf", "fold", "accuracy"])

    scored = df.sparkSession.range(0, len(tasks), 1, len(tasks)).mapInPandas(
        score, "num_trees int, max_depth int, min_leaf int, fold int, accuracy double")
    found = {tuple(line[:4]): line.accuracy for line in scored.collect()}
    return {setting: sum(found[*setting, fold] for fold in range(folds)) / folds for setting in {key[:3] for key in found}}
