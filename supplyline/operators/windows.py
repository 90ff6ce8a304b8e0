"""Ordered and trailing-window analyses that stay balanced under skewed keys.

A plain ``Window.partitionBy(key)`` sends every row of a key to one task;
with one card holding a tenth of all transactions, or one customer group
placing a large share of orders, that task dominates the job. The helpers
here split such groups:

* ``trailing_window_stats`` keeps running sums per (key, time bucket), with the
  totals of the bucket(s) before as context, so each task holds at most a few
  buckets of one key, and every trailing frame is still complete.
* ``ordered_sequence`` range-partitions on (group, time, tie-breaker), numbers
  rows locally inside each partition, and adds per-partition offsets from a
  small summary, so even a single huge group is numbered in parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import LATE, calendar_date
from ..session import ensure_lineage_checkpoints


def trailing_window_stats(
    df: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    span: int,
    slices: int = 1,
    count_name: str = "window_count",
    sum_name: str = "window_sum",
) -> DataFrame:
    """Per row: rows and sum of ``value_col`` with the same key in [t - span, t].

    Both ends are included, as is the row itself and every row with the same
    time. Rows are first totalled per key and time. Each total enters a running
    sum at its time and leaves it right after the frame's end, so the work is
    linear in the rows however dense a key is. Running sums start anew in each
    time bucket of width ``span / slices``, with the totals of the ``slices``
    buckets before as context, so that one key's rows are spread over tasks.
    Sums are exact for values of up to six decimals.
    """
    if span % slices:
        raise ValueError("span must be a multiple of slices")
    totals = df.groupBy(F.col(key).alias("_key"), F.col(time_col).alias("_time")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(value_col).cast("decimal(28,6)")).alias("_sum")
    )
    bucket = F.floor(F.col("_time") / F.lit(span // slices)).cast("bigint")
    spread = totals.withColumn("_shift", F.explode(F.sequence(F.lit(0), F.lit(slices))))
    changes = spread.select("_key", (bucket + F.col("_shift")).alias("_bucket"), F.inline(F.array(
        F.struct((F.col("_shift") == 0).alias("_own"), "_time", "_n", "_sum"),
        F.struct(F.lit(False).alias("_own"), (F.col("_time") + span + 1).alias("_time"), (-F.col("_n")).alias("_n"),
                 (-F.col("_sum")).alias("_sum")),
    )))
    w = Window.partitionBy("_key", "_bucket").orderBy("_time").rangeBetween(Window.unboundedPreceding, 0)
    stats = changes.withColumn(count_name, F.sum("_n").over(w)).withColumn(
        sum_name, F.sum("_sum").over(w).cast("double")).filter("_own")
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(time_col).eqNullSafe(F.col("_time"))
    return df.join(stats.select("_key", "_time", count_name, sum_name), same).drop("_key", "_time")


def ordered_sequence(
    df: DataFrame,
    group: str,
    order_cols: Sequence[str],
    value_col: str,
    num_partitions: int | None = None,
    seq_name: str = "seq",
    prev_name: str = "prev",
) -> DataFrame:
    """Per row: its 1-based position within ``group`` by ``order_cols``, and the
    previous row's ``value_col`` (NULL for the first row of a group).

    ``order_cols`` must make the order total within a group (end with a
    unique tie-breaker).
    """
    spark = df.sparkSession
    ensure_lineage_checkpoints(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [group, *order_cols]
    parted = df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys]).withColumn(
        "_part", F.spark_partition_id()
    ).checkpoint()  # partition numbers are read twice below and must not be drawn anew
    local_w = Window.partitionBy("_part", group).orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    local = parted.withColumn("_lseq", F.row_number().over(local_w)).withColumn(
        "_lprev", F.lag(value_col).over(local_w)
    )
    # The summary is built from the windowed rows, which are already hashed
    # on (partition, group), so it needs no shuffle of the full data.
    summary = local.groupBy(group, "_part").agg(
        F.count(F.lit(1)).alias("_cnt"), F.max_by(F.col(value_col), F.col("_lseq")).alias("_last")
    )
    sw = Window.partitionBy(group).orderBy("_part")
    summary = summary.withColumn(
        "_offset",
        F.coalesce(F.sum("_cnt").over(sw.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    ).withColumn("_plast", F.lag("_last").over(sw))
    joined = local.join(summary.select(group, "_part", "_offset", "_plast"), [group, "_part"], "inner")
    return joined.withColumn(seq_name, (F.col("_lseq") + F.col("_offset")).cast("int")).withColumn(
        prev_name, F.when(F.col("_lseq") == 1, F.col("_plast")).otherwise(F.col("_lprev"))
    ).drop("_part", "_lseq", "_lprev", "_offset", "_plast")


def card_velocity_24h(raw_fraud: DataFrame, span: int = 86400, slices: int = 1) -> DataFrame:
    """For every transaction with an id: the card's transactions and money in the preceding 24 hours.

    Repeated rows are separate transactions; the row itself is included.
    """
    tx = raw_fraud.filter(F.col("TransactionID").isNotNull()).select(
        F.col("TransactionID").alias("transaction_id"),
        "card1",
        F.col("TransactionDT").alias("transaction_dt"),
        F.col("TransactionAmt").alias("_amount"),
    )
    out = trailing_window_stats(
        tx, "card1", "transaction_dt", "_amount", span, slices, "txn_count_24h", "amount_sum_24h"
    )
    return out.select("transaction_id", "card1", "transaction_dt", "txn_count_24h", "amount_sum_24h")


def customer_order_gaps(stg_orders: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Each customer's orders in time order with sequence number and days since the previous one.

    An order is a distinct (customer, order id) dated by its earliest row, so
    repeated rows and re-exported versions add nothing.
    """
    orders = (
        stg_orders.filter(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_id", "order_id")
        .agg(F.min("order_date").alias("order_date"))
    )
    seq = ordered_sequence(orders, "customer_id", ["order_date", "order_id"], "order_date", num_partitions,
                           "order_seq", "_prev_date")
    gap = F.timestamp_diff("SECOND", F.col("_prev_date"), F.col("order_date")) / F.lit(86400.0)
    return seq.select("customer_id", "order_id", "order_date", "order_seq", gap.alias("days_since_prev"))


def rolling_late_share_7d(fulfillment: DataFrame, days: int = 7) -> DataFrame:
    """Per order day: rows, late rows and late share over the trailing ``days`` calendar days.

    Daily counts are computed first (one small row per day); each day's
    counts are then credited to itself and the next ``days - 1`` days and
    summed, which is a plain distributed aggregate with no single-partition
    window. Only days that have rows of their own are reported.
    """
    daily = fulfillment.groupBy(calendar_date("order_date").alias("day")).agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(F.col("delivery_status") == LATE).alias("_late")
    )
    credited = daily.withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).select(
        F.date_add("day", F.col("_k")).alias("day"), "_n", "_late", (F.col("_k") == 0).alias("_own")
    )
    # A day is reported when it received its own counts (offset 0), so no
    # second pass is needed to find the days that have rows.
    rolled = credited.groupBy("day").agg(
        F.sum("_n").alias("rows_7d"), F.sum("_late").alias("late_7d"), F.max("_own").alias("_has_rows")
    )
    return rolled.filter("_has_rows").select(
        "day",
        F.col("rows_7d").cast("bigint").alias("rows_7d"),
        F.col("late_7d").cast("bigint").alias("late_7d"),
        (F.col("late_7d").cast("double") / F.col("rows_7d").cast("double") * 100.0).alias("late_share_pct"),
    )
