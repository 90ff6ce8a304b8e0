"""Demand per product: order lines expected in the quarter after a cut date.

A linear regression learns how a product's last four quarters lead to its next
one, from the two quarters before the cut, and is then applied at the cut.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUT = dt.date(2024, 10, 1)
QUARTERS = 4
FEATURES = [f"quarter_{q}" for q in range(1, QUARTERS + 1)]


def order_lines(order_items: DataFrame) -> DataFrame:
    """Product and shipping day of each order line; copies of a line count once."""
    day = F.to_date(F.substring("shipping_limit_date", 1, 10))
    lines = order_items.select("order_id", "order_item_id", "product_id", day.alias("day"))
    return lines.dropDuplicates(["order_id", "order_item_id"]).select("product_id", "day")


def quarter_no(day, cut: dt.date):
    """Quarters between ``day`` and ``cut``: 0 for the one that starts at ``cut``, 1 for the one before it."""
    months = (F.lit(cut.year) - F.year(day)) * 12 + F.lit(cut.month) - F.month(day)
    return F.ceil(months / 3).cast("int")


def demand_history(quarterly: DataFrame, back: int) -> DataFrame:
    """Per product sold before the quarter ``back`` quarters before the cut: that quarter's lines and the four before it."""
    lines = [F.coalesce(F.sum(F.when(F.col("quarter") == back + q, F.col("lines"))), F.lit(0)).cast("double")
             for q in range(QUARTERS + 1)]
    known = quarterly.filter(F.col("quarter") >= back).groupBy("product_id").agg(
        F.max("quarter").alias("oldest"), *[c.alias(n) for c, n in zip(lines, ["label", *FEATURES])])
    return known.filter(F.col("oldest") > back).drop("oldest")


def product_demand_forecast(order_items: DataFrame, model_path: str, cut: dt.date = CUT) -> DataFrame:
    """Forecast and actual order lines in the quarter from ``cut`` for every product sold before it.

    ``cut`` is the first day of a quarter. The model is saved before it is
    used and sees nothing from the cut on. Without any earlier quarter to
    learn from, it can't be fitted and the job fails.
    """
    quarterly = order_lines(order_items).groupBy("product_id", quarter_no("day", cut).alias("quarter")).agg(
        F.count(F.lit(1)).alias("lines"))
    examples = demand_history(quarterly, 1).unionByName(demand_history(quarterly, 2))
    regression = LinearRegression(featuresCol="features", labelCol="label", predictionCol="forecast", regParam=0.01)
    fitted = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), regression]).fit(examples)
    fitted.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(demand_history(quarterly, 0))
    return scored.select(
        "product_id",
        F.greatest(F.col("forecast"), F.lit(0.0)).alias("forecast_lines"),
        F.col("label").cast("bigint").alias("actual_lines"),
    )
