"""Reading the raw source tables.

The six raw datasets are stored one Parquet file (or directory) per table,
named ``{table}.parquet`` inside a folder. Column names and types are those
of the source export; staging gives them their analytic names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Source name used by the pipeline -> table holding its raw rows.
RAW_TABLES = {
    "orders": "supply_orders",
    "payments": "order_payments",
    "items": "order_items",
    "fraud": "card_transactions",
    "patients": "patients",
    "encounters": "encounters",
}

# Hidden columns that carry each row's place in the export (file, then row).
SOURCE_FILE = "_source_file"
SOURCE_ROW = "_source_row"


def table_path(folder: str, table: str) -> str:
    """Path of one raw table inside a data folder."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str, with_position: bool = False) -> DataFrame:
    """Read one raw table; optionally keep each row's stored position.

    The stored position (file path, row index within the file) is the export
    order: later records of an order supersede earlier ones, and the first
    record of a transaction id wins. It comes from Parquet's row-index
    metadata, so it costs no shuffle and survives any split of the file.
    """
    df = spark.read.parquet(table_path(folder, table))
    return with_stored_position(df) if with_position else df


def with_stored_position(df: DataFrame) -> DataFrame:
    """Add ``_source_file`` and ``_source_row`` from the file scan's metadata."""
    return df.withColumn(SOURCE_FILE, F.col("_metadata.file_path")).withColumn(
        SOURCE_ROW, F.col("_metadata.row_index")
    )


def stored_order() -> list:
    """Sort keys that reproduce export order."""
    return [F.col(SOURCE_FILE), F.col(SOURCE_ROW)]


def position_struct():
    """A comparable struct of the stored position, for ``max_by`` / ``min_by``."""
    return F.struct(F.col(SOURCE_FILE), F.col(SOURCE_ROW))


def drop_position(df: DataFrame) -> DataFrame:
    return df.drop(SOURCE_FILE, SOURCE_ROW)
