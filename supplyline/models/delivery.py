"""Late-delivery scoring at approval time, learned from past orders.

Only facts known when an order is approved are used: purchase, approval and
promised times, the order's lines and its payments. Delivery and carrier times
are never features. All features are joins and aggregates on the cluster;
the model is a Spark ML gradient-boosted tree pipeline saved to shared
storage before scoring.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import LATE, delivery_status, try_parse_timestamp
from ..operators.analysis import order_item_summary, order_payment_totals

# Orders purchased from this date on form the held-out period.
HOLDOUT_START = dt.date(2024, 7, 1)

FEATURES = [
    "promised_days", "approval_hours", "purchase_hour", "purchase_dow", "purchase_month",
    "item_count", "seller_count", "total_price", "total_freight",
    "payment_count", "total_paid", "max_installments",
]


def labelled_orders(latest_orders: DataFrame, raw_orders: DataFrame) -> DataFrame:
    """Latest order versions with both delivery and promise times, their label and approval time."""
    approved = raw_orders.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max(try_parse_timestamp("order_approved_at")).alias("approved_at")
    )
    done = latest_orders.filter(F.col("delivered_date").isNotNull() & F.col("estimated_date").isNotNull())
    return done.join(approved, "order_id", "left").withColumn(
        "is_late", delivery_status("delivered_date", "estimated_date") == LATE
    )


def order_features(orders: DataFrame, order_items: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """One feature row per order from its own times, lines and payments.

    Past late rates of sellers and customers were tried as target encodings:
    they carry no signal on later orders and leak the label on training
    orders, so they are left out.
    """
    base = orders.select(
        "order_id", "customer_id", "order_date", "is_late",
        (F.timestamp_diff("SECOND", "order_date", "estimated_date") / 86400.0).alias("promised_days"),
        F.coalesce(F.timestamp_diff("SECOND", "order_date", "approved_at") / 3600.0, F.lit(-1.0))
        .alias("approval_hours"),
        F.hour("order_date").cast("double").alias("purchase_hour"),
        F.dayofweek("order_date").cast("double").alias("purchase_dow"),
        F.month("order_date").cast("double").alias("purchase_month"),
    )
    items = order_item_summary(order_items)
    pays = order_payment_totals(stg_payments)
    feats = base.join(items, "order_id", "left").join(pays, "order_id", "left")
    return feats.fillna(0.0, subset=["item_count", "seller_count", "total_price", "total_freight",
                                     "payment_count", "total_paid", "max_installments"])


def delivery_pipeline(max_iter: int = 40, max_depth: int = 4, seed: int = 11) -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        stepSize=0.1, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[assembler, gbt])


def late_delivery_classifier(latest_orders: DataFrame, raw_orders: DataFrame, order_items: DataFrame,
                             stg_payments: DataFrame, model_path: str, cut: dt.date = HOLDOUT_START
                             ) -> DataFrame:
    """Train on orders before ``cut``, save the model, and score later orders (order_id, is_late, late_score)."""
    orders = labelled_orders(latest_orders, raw_orders)
    feats = order_features(orders, order_items, stg_payments).withColumn(
        "label", F.col("is_late").cast("double")
    )
    cut_ts = F.lit(dt.datetime.combine(cut, dt.time())).cast("timestamp_ntz")
    train = feats.filter(F.col("order_date") < cut_ts)
    holdout = feats.filter(F.col("order_date") >= cut_ts)
    delivery_pipeline().fit(train).write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(holdout)
    return scored.select("order_id", "is_late", vector_to_array("probability")[1].alias("late_score"))
