"""Which customers will order again soon: a model of what customers did after an earlier date."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import metrics, models, reporting
from larder.plans.modeling import gate
from larder.schemas import MONEY_SUM
from larder.sources.store import TableStore
from larder.sources.tables import stored_customers, stored_orders

TRAINING_DAY = dt.date(2024, 1, 1)
FORECAST_DAY = dt.date(2024, 4, 1)
RETURN_DAYS = 90
BACKTEST_START, BACKTEST_END = dt.date(2022, 7, 1), dt.date(2024, 1, 1)
FEATURES = ("total_orders", "total_revenue", "days_since_last")


def features_as_of(orders: DataFrame, customers: DataFrame, day: dt.date) -> DataFrame:
    """What was known of each customer with an order before ``day``, and whether it ordered in the RETURN_DAYS from then on."""
    return features_by_day(orders, customers, [day]).drop("as_of")


def features_by_day(orders: DataFrame, customers: DataFrame, days: list[dt.date]) -> DataFrame:
    """The features and labels of ``features_as_of`` for each of ``days`` (column as_of), from one pass over the orders."""
    def known(i: int, day: dt.date) -> list:
        before = F.col("order_date") < F.lit(day)
        soon = F.col("order_date").between(F.lit(day), F.lit(day + dt.timedelta(RETURN_DAYS - 1)))
        return [F.count(F.when(before, 1)).alias(f"orders{i}"),
                F.coalesce(F.sum(F.when(before, F.col("total_amount"))), F.lit(0)).cast(MONEY_SUM).alias(f"revenue{i}"),
                F.max(F.when(before, F.col("order_date"))).alias(f"last{i}"), F.max(soon.cast("int")).alias(f"label{i}")]

    per_customer = (orders.where(F.col("order_date") < F.lit(max(days) + dt.timedelta(RETURN_DAYS)))
                    .groupBy("customer_id").agg(*(column for i, day in enumerate(days) for column in known(i, day))))
    rows = F.explode(F.array(*(
        F.struct(F.lit(day).alias("as_of"), F.col(f"orders{i}").alias("total_orders"), F.col(f"revenue{i}").alias("total_revenue"),
                 F.datediff(F.lit(day), f"last{i}").alias("days_since_last"), F.col(f"label{i}").alias("label"))
        for i, day in enumerate(days))))
    return (reporting.of_known_customers(per_customer, customers).select("customer_id", rows.alias("row"))
            .select("customer_id", "row.*").where("total_orders > 0"))


def returning_customer_forecast(spark: SparkSession, tables_dir: str, store: TableStore | None = None) -> DataFrame:
    """The chance that each customer orders within 90 days of FORECAST_DAY.

    The accuracy of the model goes to the table ``returning_customer_accuracy``; the test customers are scored only if
    the validation accuracy is high enough.
    """
    store = store or TableStore.for_session(spark)
    orders, customers = stored_orders(spark, tables_dir), stored_customers(spark, tables_dir)
    known = models.require_rows(models.assign_split(features_as_of(orders, customers, TRAINING_DAY)).checkpoint())
    train = known.where("split = 'train'")
    if train.select("label").distinct().count() < 2:
        raise ValueError("the training customers all have the same label")
    fit = models.fit_logistic(train, feature_cols=FEATURES)
    scored = fit.predict(known)
    result = gate(scored)
    accuracy = [(metrics.accuracy(scored.where("split = 'train'")), result.validation_accuracy, result.test_accuracy)]
    store.write(spark.createDataFrame(accuracy, "train double, validation double, test double"), "returning_customer_accuracy")
    return (features_as_of(orders, customers, FORECAST_DAY).withColumn("probability", fit.probability())
            .select("customer_id", *FEATURES, "probability"))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay the forecast at each of BACKTEST_DAYS, with a model trained on the quarter start before it.

    ``baseline_accuracy`` is that of giving every customer the training customers' commoner outcome. The models are
    fitted together, from one table of customers and days.
    """
    days = quarter_starts(BACKTEST_START, BACKTEST_END)
    known = features_by_day(stored_orders(spark, tables_dir), stored_customers(spark, tables_dir), days).checkpoint()
    counts = {row["as_of"]: (row["customers"], row["returned"]) for row in
              known.groupBy("as_of").agg(F.count("*").alias("customers"), F.sum("label").alias("returned")).collect()}
    earlier = dict(zip(days[1:], days, strict=False))
    tasks = {day: models.LogisticTask(str(day), F.col("as_of") == F.lit(before)) for day, before in earlier.items()
             if (size := counts.get(before, (0, 0)))[0] >= models.MIN_TRAINING_ROWS and 0 < size[1] < size[0]}
    fits = models.fit_logistic_many(known, list(tasks.values()), FEATURES) if tasks else {}
    lines = []
    for day, before in earlier.items():
        customers, returned = counts.get(day, (0, 0))
        trained, trained_returned = counts.get(before, (0, 0))
        right = returned if 2 * trained_returned > trained else customers - returned
        expected = accuracy = area = None
        if customers and str(day) in fits:
            scored = fits[str(day)].predict(known.where(F.col("as_of") == F.lit(day)))
            expected, accuracy = scored.agg(F.sum("probability"), F.avg((F.col("prediction") == F.col("label")).cast("int"))).first()
            area = metrics.area_under_roc(scored)
        elif str(day) in fits:
            expected = 0.0
        lines.append((day, customers, returned, expected, accuracy, right / customers if customers else None, area))
    return spark.createDataFrame(lines, "as_of date, customers bigint, returned bigint, expected double, accuracy double, "
                                        "baseline_accuracy double, auc double")


def quarter_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    """The first days of the quarters from the one before ``first`` to ``last``."""
    months = range(first.year * 12 + first.month - 4, last.year * 12 + last.month, 3)
    return [dt.date(month // 12, month % 12 + 1, 1) for month in months]
