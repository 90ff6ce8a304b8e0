"""Column types and profiles of CSV sources, inferred from every value."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .csv import apply_types, csv_scan
from .sinks import parquet_sink

WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

PROFILE_SCHEMA = ("source string, column_name string, column_no int, inferred_type string, null_count bigint, "
                  "distinct_count bigint")


def column_profile(texts: DataFrame) -> DataFrame:
    """Type, NULLs and exact distinct values of each column of a table of text columns.

    A column is bigint if all values are whole numbers of 64 bits, else double
    if all are numbers, else boolean if all are true or false in any case,
    else string; without values it is double. Values are counted before they
    are tested, so a value that repeats in every row is tested once, and the
    shuffle carries each task's distinct values only. A table without rows
    has no profile rows.
    """
    cells = texts.select(F.posexplode(F.array(*[F.col(f"`{c}`") for c in texts.columns])).alias("column_no", "value"))
    counted = cells.groupBy("column_no", "value").agg(F.count(F.lit(1)).alias("n"))
    value = F.col("value")
    whole = F.when(value.isNotNull(), value.rlike(WHOLE_NUMBER) & value.try_cast("bigint").isNotNull())
    kind = (
        F.when(F.coalesce(F.bool_and(whole), F.lit(False)), "bigint")
        .when(F.coalesce(F.bool_and(value.rlike(NUMBER)), F.lit(True)), "double")
        .when(F.bool_and(F.lower(value).isin("true", "false")), "boolean")
        .otherwise("string")
    )
    return counted.groupBy("column_no").agg(
        kind.alias("inferred_type"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("n"))), F.lit(0)).alias("null_count"),
        F.count("value").alias("distinct_count"),
    )


def ingest_inferred(spark: SparkSession, paths: dict[str, str], lake_root: str, multi_line: bool = False) -> DataFrame:
    """Write each CSV source to the lake as ``{lake_root}/raw/{name}/`` with inferred types; return all profiles.

    Only the profiles, one row per header field, pass through the driver.
    """
    rows = []
    for name, path in paths.items():
        texts = csv_scan(spark, path, multi_line=multi_line)
        found = {r["column_no"]: r for r in column_profile(texts).collect()}
        types = {}
        for i, column in enumerate(texts.columns):
            kind, nulls, distinct = found[i][1:] if i in found else ("double", 0, 0)
            types[column] = kind
            rows.append((name, column, i + 1, kind, nulls, distinct))
        parquet_sink(apply_types(texts, types), f"{lake_root.rstrip('/')}/raw", name)
    return spark.createDataFrame(rows, PROFILE_SCHEMA)
