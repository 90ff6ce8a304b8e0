"""Incremental loads into keyed tables: append-new-keys and merge-by-key.

Both are safe to repeat: the result depends only on the target and the
batch, so re-sending a batch after a stop, or running a merge twice, leaves
the same table.

* ``append_new_keys`` keeps the first record of each key ever loaded. The
  batch is reduced to its first row per key (by stored position), anti-joined
  against the target's key column only, and appended. Only stored keys within
  the batch's own range are read: files are sorted by key, so with rising ids
  a new batch skips the history. A batch of few keys reads only their
  buckets, whatever the ids. The target is bucketed by key, so the anti join
  shuffles only the batch.
* ``merge_by_key`` replaces or inserts each key's last batch record. It only
  adds the batch's records to a table of changes; the merged table is a view
  of each key's last change. After some merges the changes are written anew
  without the replaced ones, and the view moves there in one catalog update.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..operators.analysis import first_record_per_key
from ..sources.sinks import observed_count, quoted
from ..sources.tables import SOURCE_FILE, SOURCE_ROW, position_struct

FEW_KEYS = 50  # a batch of at most this many keys looks up the keys themselves, not their range
CHANGE = "_change"  # number of the merge that wrote a record


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def create_keyed_table(spark: SparkSession, table: str, schema: StructType | str, key: str, path: str,
                       buckets: int = 64) -> None:
    """Create an empty Parquet table bucketed by ``key`` at ``path`` if it does not exist.

    ``buckets`` fixes how many key ranges the table is split into; joins on the
    key then read each bucket in place instead of shuffling the table. Use at
    least ``spark.sql.shuffle.partitions`` buckets, or the planner shuffles
    the table anyway to match the other side.
    """
    if table_exists(spark, table):
        return
    empty = spark.createDataFrame([], schema)
    (
        empty.write.mode("ignore").format("parquet").option("path", path)
        .bucketBy(buckets, key).sortBy(key).saveAsTable(table)
    )


def append_new_keys(spark: SparkSession, table: str, batch: DataFrame, key: str) -> int:
    """Append each key's first batch row unless the key is already in ``table``; return rows appended.

    ``batch`` carries the stored position columns (its export order); rows
    with a NULL key are rejected. The table must exist (see
    ``create_keyed_table``).
    """
    first = first_record_per_key(batch, key)
    spark.catalog.refreshTable(table)
    few = [r[0] for r in batch.select(key).dropna().distinct().take(FEW_KEYS + 1)]
    if len(few) <= FEW_KEYS:
        stored = F.col(key).isin(few)
    else:
        stored = F.col(key).between(*batch.agg(F.min(key), F.max(key)).first())
    known = spark.table(table).select(key).filter(stored)
    new_rows = first.join(known, key, "left_anti")
    target_cols = spark.table(table).columns
    counted, obs = observed_count(new_rows.select(*target_cols), f"append_{table}")
    counted.write.mode("append").insertInto(table)
    # The write may run in another session (a stream's micro-batch); drop
    # this session's cached file listing so readers here see the append.
    spark.catalog.refreshTable(table)
    return int(obs.get["rows"])


def latest_per_key(batch: DataFrame, key: str) -> DataFrame:
    """The last row in stored order for each non-NULL key, position columns dropped."""
    cols = [c for c in batch.columns if c not in (key, SOURCE_FILE, SOURCE_ROW)]
    rec = F.struct(*[F.col(c) for c in cols])
    last = batch.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max_by(rec, position_struct()).alias("_r"))
    return last.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def write_merged_table(spark: SparkSession, table: str, rows: DataFrame, key: str, root: str,
                       buckets: int = 64) -> None:
    """Make ``table`` hold ``rows``, one per ``key``, ready for ``merge_by_key``; replaces its former content.

    The rows go to a new table of changes under ``root``, bucketed by key, so
    that finding each key's last change needs no shuffle. Former changes stay
    for readers that still use them.
    """
    name = f"{table}_{uuid.uuid4().hex[:12]}"
    (
        rows.withColumn(CHANGE, F.lit(0)).write.format("parquet").option("path", f"{root.rstrip('/')}/{name}")
        .bucketBy(buckets, key).sortBy(key).saveAsTable(name)
    )
    fields = ", ".join(f"`{c}`" for c in rows.columns)
    spark.sql(f"""
        CREATE OR REPLACE VIEW {quoted(table)} TBLPROPERTIES ('changes' = '{name}') AS
        SELECT last.* FROM (SELECT max_by(struct({fields}), {CHANGE}) AS last FROM {quoted(name)} GROUP BY `{key}`)""")


def merge_by_key(spark: SparkSession, table: str, batch: DataFrame, key: str, root: str,
                 prepare=None, rewrite_after: int = 20) -> DataFrame:
    """Upsert ``batch`` into ``table`` by ``key``: each key's last batch record replaces or inserts.

    ``table`` comes from ``write_merged_table``. ``prepare`` maps the reduced
    batch to its columns (for example staging types). Rows whose key is not in
    the batch stay as they are; NULL keys are ignored. Only the batch is
    written, but for every ``rewrite_after``-th merge, which writes the whole
    table without its replaced records. Merges of one table must not run at
    the same time. Returns the table after the merge.
    """
    updates = latest_per_key(batch, key)
    if prepare is not None:
        updates = prepare(updates)
    changes = spark.sql(f"SHOW TBLPROPERTIES {quoted(table)} ('changes')").first()["value"]
    number = spark.table(changes).agg(F.coalesce(F.max(CHANGE), F.lit(0))).first()[0] + 1
    updates.select(*spark.table(table).columns, F.lit(number).alias(CHANGE)).write.mode("append").insertInto(changes)
    spark.catalog.refreshTable(changes)
    if number >= rewrite_after:
        write_merged_table(spark, table, spark.table(table), key, root)
    return spark.table(table)
