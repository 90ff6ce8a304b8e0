"""Token counts kept in a cache that is keyed by content and tokenizer version."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from supplyline.llm.tokenizer import TokenizerFile, encoder

CACHE = "content_digest binary, tokenizer_digest string, n_tokens long"


def _stored(spark: SparkSession, cache: str, tokenizer_digest: str) -> DataFrame:
    """The cached counts of one tokenizer version. Equal entries may repeat after concurrent runs."""
    try:
        found = spark.read.schema(CACHE).parquet(cache)
    except AnalysisException:  # nothing stored yet
        found = spark.createDataFrame([], CACHE)
    return found.filter(F.col("tokenizer_digest") == tokenizer_digest).groupBy("content_digest").agg(
        F.max("n_tokens").alias("n_tokens"))


def count_tokens(spark: SparkSession, docs: DataFrame, tokenizer_path: str, cache: str) -> DataFrame:
    """Add ``n_tokens`` to every document, encoding only contents that the cache lacks.

    Contents are normalised by reading null as empty, and nothing else, since
    any other change could change the count. The join with the cache runs on
    digests. Each distinct missing content is encoded once, however often it
    occurs, and appended to ``cache``, a Parquet folder on shared storage that
    later runs and other tokenizers can use too. Needs a column ``text``;
    other columns and repeated rows are kept as they are, except that an
    existing ``n_tokens`` is replaced.
    """
    file = TokenizerFile(tokenizer_path)
    shipped = spark.sparkContext.broadcast(file)
    content = F.coalesce(F.col("text").cast("string"), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.diff(at) for _, at in encoder(shipped).encode(batch.column("text"))]
            n = np.concatenate(counts) if counts else np.empty(0, np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("content_digest"), pa.array(n, pa.int64())],
                                             ["content_digest", "n_tokens"])

    contents = docs.select(digest.alias("content_digest"), content.alias("text"))
    misses = contents.join(_stored(spark, cache, file.digest), "content_digest", "left_anti")
    distinct = misses.groupBy("content_digest").agg(F.first("text").alias("text"))
    distinct.mapInArrow(encode, "content_digest binary, n_tokens long").select(
        "content_digest", F.lit(file.digest).alias("tokenizer_digest"), "n_tokens"
    ).write.mode("append").parquet(cache)

    key = "_content_digest"
    counts = _stored(spark, cache, file.digest).withColumnRenamed("content_digest", key)
    return docs.drop("n_tokens").withColumn(key, digest).join(counts, key, "left").drop(key)
