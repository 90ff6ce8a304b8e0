"""Streaming jobs fed from a landing folder in two runs (a stop and a restart) equal their batch twins."""

from pathlib import Path

from pyspark.sql import functions as F

from supplyline.operators import analysis, marts, staging
from supplyline.sources.tables import read_table
from supplyline.streaming import jobs as streaming


def _land_and_run(spark, folder, table, root, start, pieces=6):
    df = read_table(spark, folder, table, with_position=True)
    n = df.count()
    df = df.withColumn("_piece", (F.col("_source_row") * pieces / n).cast("int"))
    schema = df.drop("_piece").schema
    for chunk in (range(0, pieces // 2), range(pieces // 2, pieces)):
        for k in chunk:
            df.filter(F.col("_piece") == k).drop("_piece").coalesce(1).write.mode("append").parquet(
                f"{root}/landing")
        stream = streaming.stream_files(spark, f"{root}/landing", schema, max_files_per_trigger=1)
        streaming.run_to_completion(start(stream))


def test_stream_fraud_signals_equals_batch_mart(spark, odd, scratch_dir):
    _land_and_run(spark, odd, "card_transactions", scratch_dir,
                  lambda s: streaming.start_fraud_signals(s, f"{scratch_dir}/sink", f"{scratch_dir}/ck"))
    got = streaming.fraud_signals_view(spark, f"{scratch_dir}/sink")
    batch = marts.mart_fraud_signals(staging.stg_fraud(read_table(spark, odd, "card_transactions")))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_stream_hourly_activity_equals_batch(spark, odd, scratch_dir):
    _land_and_run(spark, odd, "card_transactions", scratch_dir,
                  lambda s: streaming.start_hourly_card_activity(s, f"{scratch_dir}/sink", f"{scratch_dir}/ck"))
    got = streaming.hourly_card_activity_view(spark, f"{scratch_dir}/sink")
    batch = streaming.hourly_card_sums(read_table(spark, odd, "card_transactions"))
    key = ["card1", "window_start"]
    joined = got.join(batch.withColumnRenamed("amount_sum", "b_sum").withColumnRenamed("txn_count", "b_n")
                      .withColumnRenamed("fraud_count", "b_f"), key, "full_outer")
    bad = joined.filter((F.col("txn_count") != F.col("b_n")) | (F.col("fraud_count") != F.col("b_f"))
                        | (F.abs(F.col("amount_sum") - F.col("b_sum")) > 1e-6)
                        | F.col("txn_count").isNull() | F.col("b_n").isNull())
    assert bad.count() == 0


def test_stream_hourly_activity_adds_to_stored_totals_and_replays(spark, scratch_dir):
    """Each batch writes the new totals of its own hours, from stored totals and not from state that a restart has to load."""
    schema = "TransactionID bigint, isFraud bigint, TransactionDT bigint, TransactionAmt double, card1 bigint"
    batches = [[(1, 0, 10, 1.0, 7), (2, 1, 3700, 2.0, 7)], [(3, 1, 3800, 4.0, 7), (4, 0, 3900, 8.0, None)],
               [(5, 0, 20, 16.0, 7), (None, 0, 20, 1.0, 7)]]
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
        stream = streaming.stream_files(spark, f"{scratch_dir}/in", schema)
        streaming.run_to_completion(streaming.start_hourly_card_activity(stream, f"{scratch_dir}/sink", f"{scratch_dir}/ck"))
    streaming.hourly_totals_writer(f"{scratch_dir}/sink")(spark.createDataFrame(batches[1], schema), 1)
    columns = ["batch_id", "card1", "window_start", "txn_count", "amount_sum", "fraud_count"]
    written = {tuple(r) for r in spark.read.parquet(f"{scratch_dir}/sink").select(*columns).collect()}
    assert written == {(0, 7, 0, 1, 1.0, 0), (0, 7, 3600, 1, 2.0, 1), (1, 7, 3600, 2, 6.0, 2), (1, None, 3600, 1, 8.0, 0),
                       (2, 7, 0, 2, 17.0, 0)}
    assert not list(Path(f"{scratch_dir}/ck").rglob("state"))


def test_stream_dedup_keeps_first_row_per_id(spark, odd, scratch_dir):
    _land_and_run(spark, odd, "card_transactions", scratch_dir,
                  lambda s: streaming.start_transaction_dedup(spark, s, "dedup_probe", f"{scratch_dir}/t",
                                                              f"{scratch_dir}/ck"))
    spark.catalog.refreshTable("dedup_probe")
    got = spark.table("dedup_probe")
    first = analysis.first_record_per_key(read_table(spark, odd, "card_transactions", with_position=True),
                                          "TransactionID")
    assert got.count() == first.count()
    assert got.exceptAll(first.select(*got.columns)).count() == 0


def test_stream_alerts_once_per_order(spark, odd, scratch_dir):
    _land_and_run(spark, odd, "supply_orders", scratch_dir,
                  lambda s: streaming.start_critical_delay_alerts(spark, s, "alerts_probe", f"{scratch_dir}/t",
                                                                  f"{scratch_dir}/ck"))
    spark.catalog.refreshTable("alerts_probe")
    got = spark.table("alerts_probe")
    assert got.count() == got.select("order_id").distinct().count()
    crit = streaming.critical_records(read_table(spark, odd, "supply_orders", with_position=True))
    first = analysis.first_record_per_key(crit, "order_id").select(*got.columns)
    assert got.exceptAll(first).count() == 0 and first.exceptAll(got).count() == 0
    assert got.filter(F.col("days_late") < 7).count() == 0


def test_stream_weekly_volume_with_generous_bound_equals_batch(spark, odd, scratch_dir):
    from supplyline.operators import metrics

    payments = staging.stg_payments(read_table(spark, odd, "order_payments"))
    _land_and_run(spark, odd, "supply_orders", scratch_dir,
                  lambda s: streaming.start_weekly_volume(s, payments, f"{scratch_dir}/sink", f"{scratch_dir}/ck",
                                                          lateness="3650 days"))
    got = streaming.weekly_volume_view(spark, f"{scratch_dir}/sink")
    fulfillment = marts.mart_order_fulfillment(staging.stg_orders(read_table(spark, odd, "supply_orders")), payments)
    batch = metrics.weekly_order_volume(fulfillment)
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_stream_weekly_volume_and_late_rows_add_up_to_the_batch(spark, odd, scratch_dir):
    from supplyline.operators import metrics

    payments = staging.stg_payments(read_table(spark, odd, "order_payments"))
    _land_and_run(spark, odd, "supply_orders", scratch_dir,
                  lambda s: streaming.start_weekly_volume(s, payments, f"{scratch_dir}/sink", f"{scratch_dir}/ck",
                                                          lateness="1 day"))
    got = streaming.weekly_volume_view(spark, f"{scratch_dir}/sink")
    late = streaming.late_order_rows(spark, f"{scratch_dir}/sink")
    assert got.count() > 0 and late.count() > 0
    both = got.unionByName(metrics.weekly_order_volume(late)).groupBy("week_ending", "delivery_status").agg(
        F.sum("row_count").alias("row_count"))
    fulfillment = marts.mart_order_fulfillment(staging.stg_orders(read_table(spark, odd, "supply_orders")), payments)
    batch = metrics.weekly_order_volume(fulfillment)
    assert both.exceptAll(batch).count() == 0 and batch.exceptAll(both).count() == 0


def test_stream_fulfillment_holds_unpaid_orders_and_early_payments(spark, odd, scratch_dir):
    def start(part):
        streams = []
        for table in ("supply_orders", "order_payments"):
            rows = read_table(spark, odd, table, with_position=True)
            rows.filter(F.col("_source_row") % 2 == part).write.mode("append").parquet(f"{scratch_dir}/{table}")
            streams.append(streaming.stream_files(spark, f"{scratch_dir}/{table}", rows.schema))
        return streaming.start_order_fulfillment(*streams, f"{scratch_dir}/sink", f"{scratch_dir}/ck")

    for part in range(2):
        for query in start(part):
            streaming.run_to_completion(query)
    got = streaming.order_fulfillment_view(spark, f"{scratch_dir}/sink")
    batch = marts.mart_order_fulfillment(staging.stg_orders(read_table(spark, odd, "supply_orders")),
                                         staging.stg_payments(read_table(spark, odd, "order_payments")))
    assert got.exceptAll(batch).count() == 0 and batch.exceptAll(got).count() == 0


def test_stream_fulfillment_joins_stored_rows_and_replays(spark, scratch_dir):
    """Each batch writes the pairs it completes, from stored rows and not from state that a restart has to load."""
    orders = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, " \
        "order_delivered_customer_date string, order_estimated_delivery_date string"
    payments = "order_id string, payment_type string, payment_installments bigint, payment_value double"
    arrivals = [(["a", "b"], ["c"]), (["c"], ["a", "a"]), (["a", None], ["a", "x", None])]
    for ordered, paid in arrivals:
        order_rows = [(i, "k", "shipped", "2024-01-01 00:00:00", None, None) for i in ordered]
        spark.createDataFrame(order_rows, orders).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/o")
        spark.createDataFrame([(i, "voucher", 1, 2.5) for i in paid], payments).coalesce(1).write.mode("append").parquet(
            f"{scratch_dir}/p")
        streams = [streaming.stream_files(spark, f"{scratch_dir}/{n}", s) for n, s in (("o", orders), ("p", payments))]
        for query in streaming.start_order_fulfillment(*streams, f"{scratch_dir}/sink", f"{scratch_dir}/ck"):
            streaming.run_to_completion(query)
    written = spark.read.parquet(f"{scratch_dir}/sink/paid").groupBy("batch_id", "order_id").count()
    expected = {(1, "a", 2), (1, "c", 1), (2, "a", 4)}
    assert {tuple(r) for r in written.collect()} == expected
    arrived = spark.read.parquet(f"{scratch_dir}/sink/arrived").filter("batch_id = 1").drop("batch_id")
    streaming.payments_joiner(f"{scratch_dir}/sink")(arrived.localCheckpoint(), 1)
    assert {tuple(r) for r in written.collect()} == expected
    assert streaming.order_fulfillment_view(spark, f"{scratch_dir}/sink").count() == 8
    assert not list(Path(f"{scratch_dir}/ck").rglob("state"))


def test_replayed_batches_are_written_once(spark, odd, scratch_dir):
    """A batch that fails after its sink write is replayed on restart without duplicates."""
    df = read_table(spark, odd, "card_transactions", with_position=True)
    n = df.count()
    df = df.withColumn("_piece", (F.col("_source_row") * 4 / n).cast("int"))
    schema = df.drop("_piece").schema
    for k in range(4):
        df.filter(F.col("_piece") == k).drop("_piece").coalesce(1).write.mode("append").parquet(f"{scratch_dir}/in")
    cols = [c for c in schema.fieldNames() if not c.startswith("_source_")]
    incremental_table = "replay_probe"
    from supplyline.plans.incremental import create_keyed_table

    create_keyed_table(spark, incremental_table, df.select(*cols).schema, "TransactionID", f"{scratch_dir}/t", 8)
    write_dedup = streaming.first_occurrence_writer(spark, incremental_table, "TransactionID")
    write_sums = streaming.upsert_log_writer(f"{scratch_dir}/sums")
    state = {"failed": False}

    def flaky(batch, batch_id):
        write_dedup(batch, batch_id)
        write_sums(streaming.fraud_signal_sums(batch), batch_id)
        if batch_id == 2 and not state["failed"]:
            state["failed"] = True
            raise RuntimeError("stopped after the sink write")  # made-up failure for the test

    def run():
        stream = streaming.stream_files(spark, f"{scratch_dir}/in", schema, max_files_per_trigger=1)
        q = (stream.writeStream.option("checkpointLocation", f"{scratch_dir}/ck").foreachBatch(flaky)
             .trigger(availableNow=True).start())
        q.awaitTermination()
        return q.exception()

    try:
        assert run() is not None
    except Exception:
        pass
    assert state["failed"]
    assert run() is None
    spark.catalog.refreshTable(incremental_table)
    got = spark.table(incremental_table)
    assert got.count() == got.select("TransactionID").distinct().count()
    assert got.count() == df.filter("TransactionID IS NOT NULL").select("TransactionID").distinct().count()
    per_batch = spark.read.parquet(f"{scratch_dir}/sums")
    assert per_batch.groupBy("batch_id").count().count() == 4


def test_unpaid_orders_equal_batch_report_after_restart(spark, odd, scratch_dir):
    orders, events = (read_table(spark, odd, t, with_position=True) for t in ("supply_orders", "payment_events"))
    for half in (0, 1):
        streams = []
        for name, rows in (("orders", orders), ("events", events)):
            # The later half of each table lands first, so that the second run brings late rows.
            middle = rows.count() // 2
            part = rows.filter((F.col("_source_row") < middle) == F.lit(half == 1))
            part.coalesce(1).write.mode("append").parquet(f"{scratch_dir}/{name}")
            streams.append(streaming.stream_files(spark, f"{scratch_dir}/{name}", part.schema))
        streaming.run_to_completion(streaming.start_unpaid_orders(*streams, f"{scratch_dir}/sink", f"{scratch_dir}/ck"))
    got = streaming.unpaid_orders_view(spark, f"{scratch_dir}/sink")

    orders.createOrReplaceTempView("unpaid_orders_input")
    events.createOrReplaceTempView("unpaid_events_input")
    expected = spark.sql("""
        WITH o AS (SELECT order_id, min(CAST(order_purchase_timestamp AS TIMESTAMP_NTZ)) AS order_date
                   FROM unpaid_orders_input WHERE order_id IS NOT NULL GROUP BY order_id),
             p AS (SELECT order_id, CAST(paid_at AS TIMESTAMP_NTZ) AS paid_at
                   FROM unpaid_events_input WHERE order_id IS NOT NULL)
        SELECT o.order_id, order_date, min(paid_at) AS first_paid_at
        FROM o LEFT JOIN p ON o.order_id = p.order_id
        WHERE order_date + INTERVAL 7 DAYS < (SELECT max(paid_at) FROM p)
        GROUP BY o.order_id, order_date
        HAVING count_if(paid_at <= order_date + INTERVAL 7 DAYS) = 0""")
    assert expected.count() > 0
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0


def test_unpaid_orders_are_reported_by_batch_from_stored_times(spark, scratch_dir):
    """A batch reports the orders whose windows it closes or that it changes, and no restart has to load state."""
    orders = "order_id string, customer_id string, order_status string, order_purchase_timestamp string, " \
        "order_delivered_customer_date string, order_estimated_delivery_date string"
    events = "order_id string, paid_at string"
    arrivals = [([("a", "2024-01-01"), ("b", "2024-01-05")], [("x", "2024-01-09")]),
                ([("c", "2024-01-30")], [("x", "2024-01-20"), ("c", "2024-01-31")]), ([], [("a", "2024-01-02")])]
    for ordered, paid in arrivals:
        rows = [(i, "k", "shipped", f"{day} 00:00:00", None, None) for i, day in ordered]
        spark.createDataFrame(rows, orders).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/o")
        spark.createDataFrame([(i, f"{day} 00:00:00") for i, day in paid], events).coalesce(1).write.mode("append").parquet(
            f"{scratch_dir}/p")
        streams = [streaming.stream_files(spark, f"{scratch_dir}/{n}", s) for n, s in (("o", orders), ("p", events))]
        streaming.run_to_completion(streaming.start_unpaid_orders(*streams, f"{scratch_dir}/sink", f"{scratch_dir}/ck"))
    closed = spark.read.parquet(f"{scratch_dir}/sink/closed").select("batch_id", "order_id", "unpaid")
    assert {tuple(r) for r in closed.collect()} == {(0, "a", True), (1, "b", True), (2, "a", False)}
    assert [r.order_id for r in streaming.unpaid_orders_view(spark, f"{scratch_dir}/sink").collect()] == ["b"]
    assert not list(Path(f"{scratch_dir}/ck").rglob("state"))
