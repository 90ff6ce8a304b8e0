from supplyline.operators import quality, staging
from supplyline.plans import jobs
from tests import fixtures as fx


def test_not_null_unique_accepted(spark):
    df = spark.createDataFrame(
        [("a", None, "lost"), ("a", None, "lost"), ("a", "c", None), (None, "c", "delivered"),
         (None, "c", "Delivered"), ("b", "c", "delivered ")],
        "k string, customer string, status string",
    )
    assert quality.check_not_null(df, "customer").count() == 2
    uniq = quality.check_unique(df, "k").collect()
    assert [(r["value"], r["n_records"]) for r in uniq] == [("a", 3)]
    acc = {r["value"]: r["n_records"] for r in
           quality.check_accepted_values(df, "status", staging.ORDER_STATUSES).collect()}
    assert acc == {"lost": 2, "Delivered": 1, "delivered ": 1}


def _empty_models(spark):
    o = staging.stg_orders(fx.raw_orders_df(spark).limit(0))
    p = staging.stg_payments(fx.raw_payments_df(spark).limit(0))
    f = staging.stg_fraud(fx.raw_fraud_df(spark).limit(0))
    from supplyline.operators import marts

    ful = marts.mart_order_fulfillment(o, p)
    return {
        "stg_orders": o, "stg_payments": p, "stg_fraud": f, "mart_order_fulfillment": ful,
        "mart_shipment_delays": marts.late_rows(ful),
        "mart_fraud_signals": marts.fraud_signals(f, ["product_code", "card_type"]),
    }


def test_report_on_empty_tables_passes_all_twenty(spark):
    rows = quality.quality_report(_empty_models(spark)).collect()
    assert len(rows) == 20
    assert all(r["passed"] and r["failures"] == 0 for r in rows)


def test_report_on_real_tables_flags_dirty_rules(spark, sf01):
    rows = {(r["model"], r["column_name"], r["rule"]): r["failures"]
            for r in jobs.quality_report(spark, sf01).collect()}
    assert len(rows) == 20
    assert rows[("stg_orders", "order_id", "not_null")] == 0
    assert rows[("stg_orders", "order_id", "unique")] > 0  # re-exported orders repeat
    assert rows[("stg_orders", "order_status", "accepted_values")] >= 1  # e.g. 'Delivered'
    assert rows[("mart_order_fulfillment", "delivery_status", "accepted_values")] == 0
    assert rows[("stg_fraud", "is_fraud", "not_null")] == 0
