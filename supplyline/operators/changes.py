"""Change data capture: repeated exports of the same records turned into a log of inserts and updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import SOURCE_FILE, SOURCE_ROW, stored_order


def change_log(records: DataFrame, key: str) -> DataFrame:
    """One row per insert or update of each key, in stored order.

    ``records`` carry their stored position. A key's first record is an
    insert; a later one is an update if any column differs from the record
    before it (two NULLs are equal), else it adds nothing. Records with a NULL
    key are left out. Both windows share one shuffle and one sort.
    """
    values = [c for c in records.columns if c not in (key, SOURCE_FILE, SOURCE_ROW)]
    exported = Window.partitionBy(key).orderBy(*stored_order())
    differing = [F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in values]
    compared = (
        records.filter(F.col(key).isNotNull())
        .withColumn("_before", F.lag(F.struct(*values)).over(exported))
        .withColumn("changed_columns", F.when(F.col("_before").isNotNull(), F.concat_ws(",", *differing)))
    )
    changes = compared.filter(F.col("changed_columns").isNull() | (F.col("changed_columns") != ""))
    return changes.select(
        key,
        F.row_number().over(exported).alias("change_no"),
        F.when(F.col("changed_columns").isNull(), "insert").otherwise("update").alias("change_type"),
        "changed_columns",
        F.lead(F.lit(1)).over(exported).isNull().alias("is_current"),
        *values,
    )
