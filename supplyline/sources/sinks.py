"""Sinks: Parquet datasets, catalog tables and JDBC tables, each replaced whole.

Row counts are taken on the write itself with ``DataFrame.observe``, so a
load reports what it wrote without a second pass over the data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F


def observed_count(df: DataFrame, name: str) -> tuple[DataFrame, Observation]:
    """``df`` with a row-count observation that is filled when an action runs on it."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def parquet_sink(df: DataFrame, root: str, name: str) -> int:
    """Write ``df`` as the Parquet dataset ``{root}/{name}/``, replacing it; return rows written."""
    counted, obs = observed_count(df, f"parquet_{name}")
    counted.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}")
    return int(obs.get["rows"])


def parquet_scan(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the lake dataset ``{root}/{name}/``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}")


def quoted(identifier: str) -> str:
    return ".".join(f"`{part}`" for part in identifier.split("."))


def create_schema(spark: SparkSession, schema: str, location: str | None = None) -> None:
    """Create a catalog schema (database) if it does not exist."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {quoted(schema)}{loc}")


def table_sink(df: DataFrame, table: str, path: str | None = None, bucket_by: tuple[str, int] | None = None,
               cluster_by: str | None = None) -> int:
    """Replace catalog table ``table`` with ``df`` (rows and schema); return rows written.

    With ``path`` the table's files live there (an external table), which is
    how a shared warehouse folder is used on a cluster. ``cluster_by`` sorts
    rows within each output file, so Parquet row-group statistics on that
    column let later range filters skip most of a file.
    """
    if cluster_by:
        df = df.sortWithinPartitions(cluster_by)
    counted, obs = observed_count(df, f"table_{table}")
    writer = counted.write.mode("overwrite").format("parquet")
    if path:
        writer = writer.option("path", path)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[1], bucket_by[0]).sortBy(bucket_by[0])
    writer.saveAsTable(table)
    return int(obs.get["rows"])


def table_scan(spark: SparkSession, table: str) -> DataFrame:
    """Read a whole catalog table (callers may ``persist()`` it)."""
    return spark.table(table)


def jdbc_sink(df: DataFrame, url: str, table: str, properties: Mapping[str, str] | None = None,
              num_partitions: int | None = None) -> int:
    """Replace JDBC table ``table`` with ``df``; return rows written.

    ``num_partitions`` bounds the concurrent connections to the database.
    """
    counted, obs = observed_count(df, f"jdbc_{table}")
    out = counted.coalesce(num_partitions) if num_partitions else counted
    out.write.jdbc(url, table, mode="overwrite", properties=dict(properties or {}))
    return int(obs.get["rows"])


def jdbc_scan(spark: SparkSession, url: str, table: str, properties: Mapping[str, str] | None = None,
              partition_column: str | None = None, lower: int | None = None, upper: int | None = None,
              num_partitions: int | None = None) -> DataFrame:
    """Read a JDBC table, split into ranges of ``partition_column`` when given."""
    props = dict(properties or {})
    if partition_column:
        return spark.read.jdbc(url, table, column=partition_column, lowerBound=lower, upperBound=upper,
                               numPartitions=num_partitions, properties=props)
    return spark.read.jdbc(url, table, properties=props)


def load_row_counts(spark: SparkSession, counts: Mapping[str, int], name_col: str = "table_name") -> DataFrame:
    """A small report DataFrame of rows written per table."""
    return spark.createDataFrame([(k, int(v)) for k, v in counts.items()], f"{name_col} string, row_count bigint")
