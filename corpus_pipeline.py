"""From raw documents to packed training sequences: the stages in order, each storing its result for the next.

``run(spark, folder)`` reads ``folder/documents.parquet`` and, for the toxicity
labels, ``folder/labels.parquet``. Every stage but the last returns documents
with the columns it was given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from supplyline.llm import mixing, packing, quality, simhash, toxicity
from supplyline.session import shared_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality.keep_good(spark, docs)


def clean_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop toxic documents, by a model learned from the labels of those still here."""
    model = toxicity.learn(spark.read.parquet(f"{folder}/labels.parquet"), docs)
    return toxicity.keep_clean(spark, docs, model)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(spark, docs, shingle_words=4, max_bits=4)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their weights, at most three times each."""
    return mixing.mixed_documents(spark, docs, weights=(5, 2, 1), max_epochs=3)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the mix into sequences of at most 2048 tokens."""
    return packing.pack(spark, docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), window=2048)


STAGES = [
    ("quality rules", good_documents),
    ("toxicity", clean_documents),
    ("near duplicates", distinct_documents),
    ("source mix", mixed_documents),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder`` and return the last one's result."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        place = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(place)
        docs = spark.read.parquet(place)
    return docs
