"""Results and plans that must not depend on how the rows are spread."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from larder.operators import models
from larder.plans import dashboard


@pytest.fixture
def noisy_rows(spark):
    """Labels that the features explain only in part."""
    return spark.range(1, 1200).select(
        F.col("id").alias("customer_id"), (F.col("id") % 7).alias("total_orders"),
        (F.col("id") * 37 % 1000).cast("double").alias("total_revenue"),
        (F.abs(F.xxhash64("id")) % 10 < 3 + F.col("id") % 2 * 4).cast("int").alias("label"))


def test_folds_share_each_label_evenly(noisy_rows):
    counts = models.assign_fold(noisy_rows, 5).groupBy("label", "fold").count().collect()
    for label in (0, 1):
        sizes = [row["count"] for row in counts if row.label == label]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1


def test_folds_do_not_depend_on_partitions(noisy_rows):
    few, many = (models.assign_fold(noisy_rows.repartition(n), 5).select("customer_id", "fold") for n in (2, 9))
    assert few.exceptAll(many).count() == 0


def test_forest_does_not_depend_on_partitions(noisy_rows):
    def predictions(partitions):
        train = noisy_rows.repartition(partitions)
        model = models.fit_forest(train, num_trees=5, max_depth=8)
        return {row.customer_id: row.prediction for row in models.predict_forest(model, noisy_rows).collect()}

    assert predictions(3) == predictions(7)


def test_busiest_customer_is_split_in_the_filtered_view(spark, tmp_path):
    spark.range(1, 2001).select(F.col("id").alias("customer_id"), F.lit("n").alias("customer_name")).write.parquet(
        str(tmp_path / "shop_customers.parquet"))
    spark.range(0, 120_000, 1, 12).select(
        F.col("id").alias("order_id"), F.lit(2000).cast("decimal(18,2)").alias("total_amount"),
        F.lit("2023-05-01").cast("date").alias("order_date"),
        F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 2500).cast("long").alias("customer_id")).write.parquet(
        str(tmp_path / "shop_orders.parquet"))
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    before = {key: spark.conf.get(key, None) for key in conf}
    try:
        for key, value in conf.items():
            spark.conf.set(key, value)
        view = dashboard.filtered_orders(spark, str(tmp_path))
        view.collect()
        assert "skew=true" in view._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
