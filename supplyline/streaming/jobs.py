"""Structured Streaming jobs over the order and card-transaction streams.

Every job reads a streaming DataFrame of raw rows (for example
``spark.readStream.parquet`` over a landing folder), keeps its place in the
query's checkpoint, and writes through ``foreachBatch`` in a way that makes a
replayed micro-batch harmless:

* Aggregates write each batch's updated groups to ``{sink}/batch_id={n}/``,
  overwriting that folder on a replay; the current result is, per key, the row
  of the highest batch id (``current_groups``). The sink is append-only, so no
  batch rewrites history. Few groups are Spark stateful aggregations in update
  mode; many, such as card hours, add to the totals stored in the sink, so
  that a restart has no state to load.
* First-occurrence sinks (alerts, deduplicated transactions) reduce each batch
  to the first row per key in stored order and anti-join it against the keys
  already in the keyed sink table, so a replay appends nothing twice.

Rows carry their stored position (``_source_file``, ``_source_row``) so
"first" and "last" mean export order even inside one micro-batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.expressions import (
    LATE,
    amount_as_decimal,
    days_late,
    delivery_status,
    exact_mean,
    exact_rate_pct,
    fraud_flag,
    parse_timestamp,
)
from ..operators import marts, metrics, staging
from ..plans.incremental import append_new_keys, create_keyed_table
from ..sources.tables import SOURCE_FILE, SOURCE_ROW, with_stored_position

BATCH_COL = "batch_id"


def stream_files(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet landing folder as a stream; each new file is new input.

    Rows carry their stored position, unless the files hold one already.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(path)
    return stream if SOURCE_ROW in stream.columns else with_stored_position(stream)


def run_to_completion(query: StreamingQuery) -> None:
    """Block until an available-now query has drained its input, re-raising failures."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _write_batch(updated: DataFrame, batch_id: int, sink: str) -> None:
    updated.withColumn(BATCH_COL, F.lit(batch_id).cast("bigint")).write.mode("overwrite").parquet(
        f"{sink.rstrip('/')}/{BATCH_COL}={batch_id}"
    )


def _write_empty(rows: DataFrame, sink: str) -> None:
    """Make a sink readable before its first batch."""
    _write_batch(rows.sparkSession.createDataFrame([], rows.schema), -1, sink)


def upsert_log_writer(sink: str):
    """foreachBatch function writing each batch's updated groups to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, sink)

    return write


def current_groups(spark: SparkSession, sink: str, keys: Sequence[str], before: int | None = None) -> DataFrame:
    """Latest version of every group in an upsert-log sink, or of those ``before`` a batch (NULL keys are ordinary groups)."""
    log = spark.read.parquet(sink)
    if before is not None:
        log = log.filter(F.col(BATCH_COL) < before)
    values = [c for c in log.columns if c not in (*keys, BATCH_COL)]
    latest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in values])


def _start(df: DataFrame, checkpoint: str, fn, mode: str = "update", available_now: bool = True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Fraud signals ---------------------------------------------------------------


def fraud_signal_sums(raw_fraud_stream: DataFrame) -> DataFrame:
    """Per-(product, card network) sums from staged transactions (additive state).

    Works on a stream (running sums) and on a static batch alike.
    """
    tx = staging.stg_fraud(raw_fraud_stream)
    return tx.groupBy("product_code", "card_type").agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col("is_fraud")).alias("fraud_count"),
        F.sum(amount_as_decimal("transaction_amount")).alias("amount_sum"),
        F.count("transaction_amount").alias("amount_n"),
    )


def start_fraud_signals(raw_fraud_stream: DataFrame, sink: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Keep the fraud-signals mart current from a transaction stream; no row is dropped for lateness."""
    return _start(fraud_signal_sums(raw_fraud_stream), checkpoint, upsert_log_writer(sink), "update", available_now)


def fraud_signals_view(spark: SparkSession, sink: str) -> DataFrame:
    """The fraud-signals mart from the stream's sink: exact rates and means from running sums."""
    g = current_groups(spark, sink, ["product_code", "card_type"])
    return marts.sort_fraud_signals(
        g.select(
            "product_code",
            "card_type",
            "total_transactions",
            "fraud_count",
            exact_rate_pct("fraud_count", "total_transactions").alias("fraud_rate_pct"),
            exact_mean("amount_sum", "amount_n").alias("avg_transaction_amount"),
        )
    )


# Hourly card activity ------------------------------------------------------


def hourly_card_sums(raw_fraud_stream: DataFrame) -> DataFrame:
    """Running transactions, money and fraud per card and hour of transaction time."""
    tx = raw_fraud_stream.filter(F.col("TransactionID").isNotNull())
    window_start = (F.col("TransactionDT") - F.pmod(F.col("TransactionDT"), F.lit(3600))).cast("bigint")
    return tx.groupBy("card1", window_start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("TransactionAmt").alias("amount_sum"),
        F.count_if(fraud_flag("isFraud")).alias("fraud_count"),
    )


def hourly_totals_writer(sink: str):
    """foreachBatch function adding a batch to the stored totals of the cards and hours that it touches.

    Stored totals are read only within the batch's range of hours, so a stream
    in order of time skips its history, while late rows still find their hour.
    """
    keys = ["card1", "window_start"]

    def write(batch: DataFrame, batch_id: int) -> None:
        added = hourly_card_sums(batch).persist()
        try:
            hours = added.agg(F.min("window_start"), F.max("window_start")).first()
            hour = F.col("window_start")
            stored = current_groups(batch.sparkSession, sink, keys, batch_id).filter(hour.isNull() | hour.between(*hours))
            both = added.withColumn("touched", F.lit(True)).unionByName(stored.withColumn("touched", F.lit(False)))
            totals = both.groupBy(*keys).agg(F.bool_or("touched").alias("touched"), *[
                F.sum(c).alias(c) for c in ("txn_count", "amount_sum", "fraud_count")])
            _write_batch(totals.filter("touched").drop("touched"), batch_id, sink)
        finally:
            added.unpersist()

    return write


def start_hourly_card_activity(raw_fraud_stream: DataFrame, sink: str, checkpoint: str,
                               available_now: bool = True) -> StreamingQuery:
    """Per card and hour: running counts; late rows update their own hour, never dropped."""
    _write_empty(hourly_card_sums(raw_fraud_stream), sink)
    rows = raw_fraud_stream.select("TransactionID", "TransactionDT", "TransactionAmt", "card1", "isFraud")
    return _start(rows, checkpoint, hourly_totals_writer(sink), "append", available_now)


def hourly_card_activity_view(spark: SparkSession, sink: str) -> DataFrame:
    return current_groups(spark, sink, ["card1", "window_start"]).select(
        "card1", "window_start", "txn_count", "amount_sum", "fraud_count"
    )


# First-occurrence sinks ------------------------------------------------------


def first_occurrence_writer(spark: SparkSession, table: str, key: str):
    """foreachBatch function appending each key's first row unless the table already has the key."""

    def write(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(spark, table, batch.filter(F.col(key).isNotNull()), key)

    return write


def start_transaction_dedup(spark: SparkSession, raw_fraud_stream: DataFrame, table: str, table_path: str,
                            checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Ingest the transaction stream into ``table`` with each transaction id exactly once."""
    cols = [c for c in raw_fraud_stream.columns if c not in (SOURCE_FILE, SOURCE_ROW)]
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    create_keyed_table(spark, table, raw_fraud_stream.select(*cols).schema, "TransactionID", table_path, buckets)
    return _start(raw_fraud_stream, checkpoint, first_occurrence_writer(spark, table, "TransactionID"),
                  "append", available_now)


ALERT_SCHEMA = "order_id string, customer_id string, delivered_date timestamp_ntz, estimated_date timestamp_ntz, " \
    "days_late int"


def critical_records(raw_orders_stream: DataFrame, critical: int = 7) -> DataFrame:
    """Typed order records that are late by ``critical`` days or more, with their stored position."""
    typed = staging.drop_null_keys(raw_orders_stream, "order_id").select(
        "order_id",
        "customer_id",
        parse_timestamp("order_delivered_customer_date").alias("delivered_date"),
        parse_timestamp("order_estimated_delivery_date").alias("estimated_date"),
        SOURCE_FILE,
        SOURCE_ROW,
    )
    flagged = typed.withColumn("days_late", days_late("delivered_date", "estimated_date"))
    return flagged.filter(
        (delivery_status("delivered_date", "estimated_date") == LATE) & (F.col("days_late") >= critical)
    )


def start_critical_delay_alerts(spark: SparkSession, raw_orders_stream: DataFrame, table: str, table_path: str,
                                checkpoint: str, critical: int = 7, available_now: bool = True) -> StreamingQuery:
    """One alert per order, from its first critical record in export order, across restarts."""
    create_keyed_table(spark, table, ALERT_SCHEMA, "order_id", table_path,
                       int(spark.conf.get("spark.sql.shuffle.partitions")))
    return _start(critical_records(raw_orders_stream, critical), checkpoint,
                  first_occurrence_writer(spark, table, "order_id"), "append", available_now)


# Fulfillment from streams ----------------------------------------------------


def payments_joiner(sink: str):
    """foreachBatch function storing a batch's orders and payments, and joining them to all that came before.

    A batch writes the pairs that it completes: its payments with all orders
    so far, and its orders with the payments of earlier batches. A replay
    overwrites them. Of the stored rows, only their files grow with time; no
    task keeps any between batches.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, batch_id, f"{sink}/arrived")
        arrived = batch.sparkSession.read.parquet(f"{sink}/arrived")
        is_new = F.col(BATCH_COL) == batch_id
        orders = arrived.filter("is_order").drop("payment_amount", "payment_type")
        payments = arrived.filter("NOT is_order").select("order_id", "payment_amount", "payment_type", BATCH_COL)
        pairs = [(orders.filter(F.col(BATCH_COL) <= batch_id), payments.filter(is_new)),
                 (orders.filter(is_new), payments.filter(F.col(BATCH_COL) < batch_id))]
        with_new, with_stored = (o.join(p.drop(BATCH_COL), "order_id").select(*marts.FULFILLMENT_COLUMNS) for o, p in pairs)
        _write_batch(with_new.unionByName(with_stored), batch_id, f"{sink}/paid")

    return write


def start_order_fulfillment(raw_orders_stream: DataFrame, raw_payments_stream: DataFrame, sink: str,
                            checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Write fulfillment rows as orders and payments arrive.

    Every order is written at once, still without a payment, and again with
    each of its payments as soon as both are there, whichever came first and
    however long ago.
    """
    orders, payments = staging.stg_orders(raw_orders_stream), staging.stg_payments(raw_payments_stream)
    payments = payments.select("order_id", "payment_amount", "payment_type")
    no_payment = [F.lit(None).cast(payments.schema[c].dataType).alias(c) for c in payments.columns[1:]]
    unpaid = marts.with_delivery(orders.select("*", *no_payment))
    arriving = unpaid.withColumn("is_order", F.lit(True)).unionByName(
        payments.withColumn("is_order", F.lit(False)), allowMissingColumns=True)
    _write_empty(arriving, f"{sink}/arrived")
    _write_empty(unpaid, f"{sink}/paid")
    return [_start(arriving, checkpoint, payments_joiner(sink), "append", available_now)]


def order_fulfillment_view(spark: SparkSession, sink: str) -> DataFrame:
    """The fulfillment mart so far: the joined rows, and the orders that no payment has reached yet."""
    orders = spark.read.parquet(f"{sink}/arrived").filter("is_order").select(*marts.FULFILLMENT_COLUMNS)
    paid = spark.read.parquet(f"{sink}/paid").drop(BATCH_COL)
    return paid.unionByName(orders.join(paid.select("order_id"), "order_id", "left_anti"))


# Weekly volume with a lateness bound -------------------------------------------


def weekly_volume_writer(payments: DataFrame, sink: str, lateness: str):
    """foreachBatch function counting a batch's fulfillment rows per week and setting late ones aside.

    A row is late if its order time lies more than ``lateness`` behind the
    latest one of all batches before. Each batch stores that latest time for
    the next, so a replayed batch decides as it did before.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = marts.mart_order_fulfillment(staging.stg_orders(batch), payments).persist()
        try:
            latest = spark.read.parquet(f"{sink}/latest/{BATCH_COL}={batch_id - 1}").first()["order_date"]
            late = F.coalesce(F.col("order_date") < F.lit(latest).cast("timestamp_ntz") - F.expr(f"INTERVAL {lateness}"),
                              F.lit(False))
            _write_batch(metrics.weekly_order_volume(rows.filter(~late)), batch_id, f"{sink}/weekly")
            _write_batch(rows.filter(late), batch_id, f"{sink}/late")
            newest = F.greatest(F.max("order_date"), F.lit(latest).cast("timestamp_ntz"))
            _write_batch(rows.agg(newest.alias("order_date")), batch_id, f"{sink}/latest")
        finally:
            rows.unpersist()

    return write


def start_weekly_volume(raw_orders_stream: DataFrame, payments: DataFrame, sink: str, checkpoint: str,
                        lateness: str, available_now: bool = True) -> StreamingQuery:
    """Running fulfillment rows per order week and delivery status, from streamed orders and the payments table.

    Orders up to ``lateness`` (such as "30 days") behind the latest order time
    still count in their week. Later ones leave published weeks as they are
    and go to a side table (``late_order_rows``), so no row is lost.
    """
    nothing_yet = raw_orders_stream.sparkSession.sql("SELECT CAST(NULL AS TIMESTAMP_NTZ) AS order_date")
    _write_batch(nothing_yet, -1, f"{sink}/latest")
    return _start(raw_orders_stream, checkpoint, weekly_volume_writer(payments, sink, lateness), "append", available_now)


def weekly_volume_view(spark: SparkSession, sink: str) -> DataFrame:
    """Rows per week and delivery status over all batches, without the late ones."""
    weekly = spark.read.parquet(f"{sink}/weekly").groupBy("week_ending", "delivery_status")
    return metrics.sort_group_keys(weekly.agg(F.sum("row_count").alias("row_count")), ["week_ending", "delivery_status"])


def late_order_rows(spark: SparkSession, sink: str) -> DataFrame:
    """Fulfillment rows that came too late for the weekly volume."""
    return spark.read.parquet(f"{sink}/late").drop(BATCH_COL)


# Unpaid orders ----------------------------------------------------------------


def closed_orders_writer(sink: str, window: str):
    """foreachBatch function reporting the orders whose payment window has closed since the batch before.

    Stores each order's first order time and first and last payment time in
    the batch, and reports from the stored times of all batches: the orders
    that changed, and those whose windows the clock has passed. Each batch
    also stores the clock for the next: a replayed batch decides as it did
    before.
    """
    length = F.expr(f"INTERVAL {window}")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = spark.read.parquet(f"{sink}/clock/{BATCH_COL}={batch_id - 1}").first()["clock"]
        _write_batch(batch.groupBy("order_id").agg(
            F.min("order_date").alias("order_date"), F.min("paid_at").alias("first_paid_at"),
            F.max("paid_at").alias("last_paid_at")), batch_id, f"{sink}/times")
        times = spark.read.parquet(f"{sink}/times").filter(F.col(BATCH_COL) <= batch_id)
        newest = F.greatest(F.max("last_paid_at"), F.lit(before).cast("timestamp_ntz"))
        clock = times.filter(F.col(BATCH_COL) == batch_id).agg(newest.alias("clock")).first()["clock"]
        _write_batch(spark.range(1).select(F.lit(clock).cast("timestamp_ntz").alias("clock")), batch_id, f"{sink}/clock")
        orders = times.groupBy("order_id").agg(
            F.min("order_date").alias("order_date"), F.min("first_paid_at").alias("first_paid_at"),
            F.max(BATCH_COL).alias("changed"))
        closing = F.lit(True) if before is None else (
            (F.col("changed") == batch_id) | (F.col("order_date") >= F.lit(before).cast("timestamp_ntz") - length))
        closed = orders.filter(closing & (F.col("order_date") < F.lit(clock).cast("timestamp_ntz") - length))
        unpaid = F.col("first_paid_at").isNull() | (F.col("first_paid_at") > F.col("order_date") + length)
        _write_batch(closed.drop("changed").withColumn("unpaid", unpaid), batch_id, f"{sink}/closed")

    return write


def start_unpaid_orders(raw_orders_stream: DataFrame, payment_events_stream: DataFrame, sink: str, checkpoint: str,
                        window: str = "7 days", available_now: bool = True) -> StreamingQuery:
    """Report the orders without a payment within ``window`` of their first order time, once that window has closed.

    The clock is the latest payment time so far. Three times are stored per
    order and batch, however many records it has. A late order or payment
    changes its order's times, and the changed order is reported anew.
    ``window`` is a fixed length, such as days or hours.
    """
    paid_at = parse_timestamp("paid_at")
    no_time = F.lit(None).cast("timestamp_ntz")
    orders = staging.stg_orders(raw_orders_stream).select("order_id", "order_date", no_time.alias("paid_at"))
    paid = staging.drop_null_keys(payment_events_stream, "order_id").select(
        "order_id", no_time.alias("order_date"), paid_at.alias("paid_at"))
    _write_batch(raw_orders_stream.sparkSession.sql("SELECT CAST(NULL AS TIMESTAMP_NTZ) AS clock"), -1, f"{sink}/clock")
    return _start(orders.unionByName(paid), checkpoint, closed_orders_writer(sink, window), "append", available_now)


def unpaid_orders_view(spark: SparkSession, sink: str) -> DataFrame:
    """The orders last reported as unpaid: ``order_id``, ``order_date``, ``first_paid_at``."""
    record = F.struct("order_date", "first_paid_at", "unpaid")
    last = spark.read.parquet(f"{sink}/closed").groupBy("order_id").agg(F.max_by(record, BATCH_COL).alias("_r"))
    return last.filter("_r.unpaid").select("order_id", "_r.order_date", "_r.first_paid_at")
