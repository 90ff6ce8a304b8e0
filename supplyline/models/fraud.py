"""Fraud scoring: a gradient-boosted tree model learned from labelled card transactions.

Training uses only the earlier period and is fitted with Spark ML, so the
data never leaves the executors; the fitted pipeline is saved to shared
storage and then applied to the later, held-out period.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import fraud_flag
from ..operators.analysis import normalized_domain
from .segments import spread_rows

# Transaction time that separates training rows from the held-out period.
HOLDOUT_START_DT = 86400 * 121

NUMERIC_FEATURES = [
    "TransactionAmt", "card2", "card3", "card5", "addr1", "addr2", "dist1", "C1", "C2", "D1",
]
CATEGORICAL_FEATURES = ["ProductCD", "card4", "card6", "M4", "M6", "p_domain", "r_domain"]


def transaction_features(raw_fraud: DataFrame) -> DataFrame:
    """Model inputs derived from one transaction row; missing numbers become -1."""
    derived = raw_fraud.select(
        "*",
        normalized_domain("P_emaildomain").alias("p_domain"),
        normalized_domain("R_emaildomain").alias("r_domain"),
        F.log1p(F.col("TransactionAmt")).alias("log_amount"),
        (F.pmod(F.col("TransactionDT"), F.lit(86400)) / 3600.0).alias("hour_of_day"),
        (F.round(F.col("TransactionAmt") * 100) % 100).alias("cents"),
        F.col("P_emaildomain").isNull().cast("double").alias("p_missing"),
        F.col("R_emaildomain").isNull().cast("double").alias("r_missing"),
        F.col("M4").isNull().cast("double").alias("m4_missing"),
    )
    filled = derived.fillna(-1.0, subset=NUMERIC_FEATURES)
    return filled.fillna("(none)", subset=CATEGORICAL_FEATURES)


def fraud_pipeline(max_iter: int = 60, max_depth: int = 5, seed: int = 7) -> Pipeline:
    """Indexed features and boosted trees. Mail domains enter as their rank by frequency, a number, so there may be any
    number of them; the other text features have a few values each."""
    indexer = StringIndexer(inputCols=CATEGORICAL_FEATURES, outputCols=[f"{c}_ix" for c in CATEGORICAL_FEATURES],
                            handleInvalid="keep", stringOrderType="frequencyDesc")
    ranks = SQLTransformer(statement="SELECT *, p_domain_ix + 0.0D AS p_domain_rank, r_domain_ix + 0.0D AS r_domain_rank "
                                     "FROM __THIS__")
    features = NUMERIC_FEATURES + ["log_amount", "hour_of_day", "cents", "p_missing", "r_missing",
                                   "m4_missing"] + [f"{c}_ix" for c in CATEGORICAL_FEATURES if "domain" not in c]
    features += ["p_domain_rank", "r_domain_rank"]
    assembler = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=max_iter, maxDepth=max_depth,
                        maxBins=64, stepSize=0.1, subsamplingRate=0.8, seed=seed)
    return Pipeline(stages=[indexer, ranks, assembler, gbt])


def split_periods(raw_fraud: DataFrame, holdout_start: int = HOLDOUT_START_DT) -> tuple[DataFrame, DataFrame]:
    """(training rows with a 0/1 label, holdout rows) among transactions with an id."""
    keyed = raw_fraud.filter(F.col("TransactionID").isNotNull())
    train = keyed.filter((F.col("TransactionDT") < holdout_start) & F.col("isFraud").isin(0, 1))
    holdout = keyed.filter(F.col("TransactionDT") >= holdout_start)
    return train, holdout


def train_fraud_model(train: DataFrame, model_path: str, **params) -> PipelineModel:
    """Fit on the training period and save the fitted pipeline to ``model_path``.

    The trees pass over the rows some hundred times, and each pass takes as
    long as its largest task. Files hold rows in order of time, so some have
    few training rows or none: the finished features are dealt anew.
    """
    labelled = transaction_features(train).withColumn("label", F.col("isFraud").cast("double"))
    *preparation, trees = fraud_pipeline(**params).getStages()
    prepared = Pipeline(stages=preparation).fit(labelled)
    features = prepared.transform(labelled).select("TransactionID", "label", "features")
    model = PipelineModel([*prepared.stages, trees.fit(spread_rows(features, order_by="TransactionID"))])
    model.write().overwrite().save(model_path)
    return model


def score_transactions(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """transaction_id, is_fraud (label = 1) and fraud_score in [0, 1] per row."""
    scored = model.transform(transaction_features(rows))
    return scored.select(
        F.col("TransactionID").alias("transaction_id"),
        fraud_flag("isFraud").alias("is_fraud"),
        vector_to_array("probability")[1].alias("fraud_score"),
    )


def fraud_classifier(raw_fraud: DataFrame, model_path: str, holdout_start: int = HOLDOUT_START_DT) -> DataFrame:
    """Train on the earlier period, save the model, reload it and score the holdout period."""
    train, holdout = split_periods(raw_fraud, holdout_start)
    train_fraud_model(train, model_path)
    return score_transactions(PipelineModel.load(model_path), holdout)
