"""Behaviour segments of card transactions by amount, time of day and counters.

Features are log-scaled and standardized, then clustered with Spark ML's
k-means (k-means|| initialisation, fully distributed). Every transaction gets
its segment; a per-segment profile describes what each segment holds.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import fraud_flag

# k-means keeps its rows in memory, some 230 bytes each, and a task reads all rows of its part in every round.
ROWS_PER_TASK = 500_000

SEGMENT_FEATURES = ["log_amount", "hour_sin", "hour_cos", "log_c1", "log_c2", "log_d1"]


def segment_features(raw_fraud: DataFrame) -> DataFrame:
    """Transactions with an id and their numeric behaviour features."""
    hour = F.pmod(F.col("TransactionDT"), F.lit(86400)) / 3600.0
    angle = hour * F.lit(2.0 * 3.141592653589793 / 24.0)
    return raw_fraud.filter(F.col("TransactionID").isNotNull()).select(
        "TransactionID",
        "TransactionAmt",
        "ProductCD",
        "isFraud",
        F.log1p(F.greatest(F.col("TransactionAmt"), F.lit(0.0))).alias("log_amount"),
        F.sin(angle).alias("hour_sin"),
        F.cos(angle).alias("hour_cos"),
        F.log1p(F.greatest(F.coalesce(F.col("C1"), F.lit(0.0)), F.lit(0.0))).alias("log_c1"),
        F.log1p(F.greatest(F.coalesce(F.col("C2"), F.lit(0.0)), F.lit(0.0))).alias("log_c2"),
        F.log1p(F.greatest(F.coalesce(F.col("D1"), F.lit(0.0)), F.lit(0.0))).alias("log_d1"),
    )


def segment_pipeline(k: int = 5, seed: int = 3) -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=SEGMENT_FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True, withStd=True),
        KMeans(featuresCol="features", predictionCol="segment", k=k, seed=seed, maxIter=30),
    ])


def spread_rows(features: DataFrame, rows_per_task: int = ROWS_PER_TASK, order_by: str | None = None) -> DataFrame:
    """Deal a large table evenly over tasks, however many rows its files pack into one part.

    The number of tasks is a multiple of the cores, so that none idles while
    the last tasks run. With ``order_by``, each task has its rows in that
    order, so that a seeded draw from them can be repeated.
    """
    tasks = -(-features.count() // rows_per_task)
    if tasks <= 1:
        return features
    cores = features.sparkSession.sparkContext.defaultParallelism
    dealt = features.repartition(-(-tasks // cores) * cores)
    return dealt.sortWithinPartitions(order_by) if order_by else dealt


def transaction_segments(raw_fraud: DataFrame, model_path: str, k: int = 5) -> DataFrame:
    """Fit k-means segments, save the model, and assign each transaction (id, segment, amount, hour)."""
    feats = segment_features(raw_fraud)
    segment_pipeline(k).fit(spread_rows(feats.select(*SEGMENT_FEATURES))).write().overwrite().save(model_path)
    assigned = PipelineModel.load(model_path).transform(feats)
    return assigned.select(
        F.col("TransactionID").alias("transaction_id"),
        F.col("segment").cast("int").alias("segment"),
        F.col("TransactionAmt").alias("transaction_amount"),
        F.col("ProductCD").alias("product_code"),
        fraud_flag("isFraud").alias("is_fraud"),
    )


def segment_profile(assigned: DataFrame) -> DataFrame:
    """Per segment: transactions, mean amount and share flagged as fraud."""
    return assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.avg("transaction_amount").alias("mean_amount"),
        F.avg(F.col("is_fraud").cast("double")).alias("fraud_share"),
    )
