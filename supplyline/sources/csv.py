"""CSV sources: header-driven scans with explicit types applied by column name.

Source exports follow pandas-style conventions: doubled quotes inside quoted
fields, several textual NULL tokens, and columns beyond those we name. The
scan therefore reads every column as text, turns the NULL tokens into NULL,
and only then casts the columns whose types are known, by name. Unknown
columns pass through as text.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType

from .records import csv_records

# Field texts read as NULL, as pandas does by default (the empty field too).
NULL_TOKENS = ("", "NA", "N/A", "null", "NULL", "NaN", "None")


def csv_options(multi_line: bool = False) -> dict[str, str]:
    """Reader options for quoted CSV with doubled inner quotes.

    ``multi_line`` must be set for sources whose quoted fields hold line
    breaks. Spark's reader then leaves each file to one task; ``read_texts``
    splits it.
    """
    return {
        "header": "true",
        "quote": '"',
        "escape": '"',
        "multiLine": "true" if multi_line else "false",
        "mode": "PERMISSIVE",
        "inferSchema": "false",
        "enforceSchema": "false",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }


def null_tokens_to_null(df: DataFrame, tokens=NULL_TOKENS) -> DataFrame:
    """Replace NULL tokens in every text column by NULL.

    The texts are tested as one array. Tests written out for every column make
    generated code too long for the JVM to compile, which then runs slowly.
    """
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not texts:
        return df
    values = F.transform(F.array(*[F.col(f"`{c}`") for c in texts]), lambda v: F.when(~v.isin(*tokens), v))
    others = [F.col(f"`{c}`") for c in df.columns if c not in texts]
    return df.select(*others, values.alias("_texts")).select(
        *[F.col("_texts")[texts.index(c)].alias(c) if c in texts else F.col(f"`{c}`") for c in df.columns])


def apply_types(df: DataFrame, types: Mapping[str, DataType | str] | StructType | None) -> DataFrame:
    """Cast the columns named in ``types``; others keep their type. Malformed values fail the job."""
    if types is None:
        return df
    if isinstance(types, StructType):
        types = {f.name: f.dataType for f in types.fields}
    return df.select(
        *[
            (F.col(f"`{c}`").cast(types[c]) if c in types else F.col(f"`{c}`")).alias(c)
            for c in df.columns
        ]
    )


def read_texts(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Every column of a CSV file or folder with a header, as text; many tasks share a large file."""
    if multi_line:
        return csv_records(spark, path, csv_options(True)).drop("_at")
    return spark.read.options(**csv_options()).csv(path)


def csv_scan(
    spark: SparkSession,
    path: str,
    types: Mapping[str, DataType | str] | StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """Read a CSV file or folder with a header; NULL tokens become NULL, known columns are typed."""
    return apply_types(null_tokens_to_null(read_texts(spark, path, multi_line)), types)


def csv_scan_head(
    spark: SparkSession,
    path: str,
    n: int,
    types: Mapping[str, DataType | str] | StructType | None = None,
    multi_line: bool = False,
) -> DataFrame:
    """The first ``n`` records of a CSV source in file order.

    A bare ``limit(n)`` does not promise the first records. Tasks read parts
    of the files and number the records in each; the parts' record counts, at
    most ``n`` each, tell how many come before. Rows are then filtered by
    place, so the cap never funnels rows through one task.
    """
    rows = csv_records(spark, path, csv_options(multi_line), first=n)
    files = spark.read.format("binaryFile").load(path).select(
        F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.file_path").alias("path"))
    parts = rows.groupBy("_at.file", "_at.block").agg(F.count(F.lit(1)).alias("records")).join(F.broadcast(files), "file")
    # One row per part of a file: a window over them is small by construction.
    before = F.sum("records").over(Window.orderBy("path", "block").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("file", "block", F.coalesce(before, F.lit(0)).alias("before")).filter(F.col("before") < n)
    at = F.col("_at")
    kept = (
        rows.join(F.broadcast(parts.toDF("_file", "_block", "_before")),
                  (at["file"] == F.col("_file")) & (at["block"] == F.col("_block")))
        .filter(F.col("_before") + at["place"] < n)
        .select(*[F.col(f"`{c}`") for c in rows.columns[1:]])
    )
    return apply_types(null_tokens_to_null(kept), types)


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """Write ``df`` as CSV with a header, quoting as the sources do; NULL becomes an empty field.

    By default every task writes its own part file. ``single_file`` funnels
    all rows through one task to produce one file in row order; use it only
    for small extracts that must be a single file. Returns the folder path.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return path
