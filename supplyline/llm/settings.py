"""Session settings that some of the larger queries need while they run."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def small_batches(spark: SparkSession):
    """Hand rows to Python in smaller batches: Spark holds several of them outside its heap."""
    return _setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "8m")


def shuffles_dropped(spark: SparkSession):
    """Let Spark delete the shuffle files of each query that ends in here; its result is stored."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
