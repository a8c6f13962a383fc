"""The search of forest settings on counted rows: as good as fitting each forest on the rows, in a few jobs. All rows are made up."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from larder.operators import forest_search, models
from larder.plans import modeling


@pytest.fixture
def customers(spark):
    """The label follows revenue and orders for four rows in five, else a coin toss."""
    coin = F.pmod(F.xxhash64("id"), F.lit(10))
    rule = ((F.col("id") * 37 % 1000 > 400) & (F.col("id") % 7 > 1)).cast("int")
    rows = spark.range(4000).select(
        F.col("id").alias("customer_id"), (F.col("id") % 7).alias("total_orders"),
        (F.col("id") * 37 % 1000).cast("double").alias("total_revenue"),
        F.when(coin == 0, 0).when(coin == 1, 1).otherwise(rule).alias("label"))
    return models.assign_split(rows).checkpoint()


def test_accuracy_is_that_of_forests_fitted_on_the_rows(customers):
    dealt = models.assign_fold(customers, 2).checkpoint()
    for depth, leaf in ((2, 1), (8, 20)):
        found = forest_search.accuracies(dealt, {"num_trees": (20,), "max_depth": (depth,), "min_leaf": (leaf,)}, models.FEATURES, 2)
        fitted = []
        for fold in range(2):
            model = models.fit_forest(dealt.where(F.col("fold") != fold), num_trees=20, max_depth=depth, min_leaf=leaf)
            scored = models.predict_forest(model, dealt.where(F.col("fold") == fold))
            fitted.append(scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()[0])
        assert found[20, depth, leaf] == pytest.approx(np.mean(fitted), abs=0.03)


def jobs_of(spark, action):
    """The result of ``action`` and how many Spark jobs it took."""
    spark.sparkContext.setJobGroup(action.__name__, "all settings")
    try:
        return action(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(action.__name__))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_all_settings_are_searched_in_a_few_jobs(spark, customers):
    def search():
        return modeling.grid_search_forest(customers)

    result, jobs = jobs_of(spark, search)
    assert len(result.grid) == 27 and jobs < 100


def test_the_whole_workflow_takes_a_few_jobs(spark, customers, monkeypatch):
    def workflow():
        return modeling.random_forest_workflow(spark, "").where("step = 'grid_search'").count()

    monkeypatch.setattr(modeling, "model_input", lambda *_: customers)
    settings, jobs = jobs_of(spark, workflow)
    assert settings == 27 and jobs < 150


def test_leaves_hold_enough_rows_and_depth_is_kept():
    rows = np.random.default_rng(1).integers(0, 50, (6, 6, 2))
    stump = forest_search.tree_shares(rows, 1, 1, np.random.default_rng(2))
    assert len(np.unique(stump[..., 0])) <= 2
    whole = forest_search.tree_shares(rows, 30, int(rows.sum()), np.random.default_rng(2))
    assert len(np.unique(whole[..., 0])) == 1 and np.allclose(whole.sum(axis=-1), 1)
