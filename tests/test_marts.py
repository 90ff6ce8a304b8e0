import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from supplyline.operators import filters, marts, metrics, staging
from tests import fixtures as fx


def models(spark):
    o = staging.stg_orders(fx.raw_orders_df(spark))
    p = staging.stg_payments(fx.raw_payments_df(spark))
    f = staging.stg_fraud(fx.raw_fraud_df(spark))
    fulfillment = marts.mart_order_fulfillment(o, p)
    return o, p, f, fulfillment


def test_staging_schemas(spark):
    o, p, f, fulfillment = models(spark)
    assert o.schema.simpleString() == (
        "struct<order_id:string,customer_id:string,order_status:string,order_date:timestamp_ntz,"
        "delivered_date:timestamp_ntz,estimated_date:timestamp_ntz>"
    )
    assert p.schema.simpleString() == (
        "struct<order_id:string,payment_type:string,payment_installments:bigint,payment_amount:double>"
    )
    assert f.schema.simpleString() == (
        "struct<transaction_id:bigint,transaction_amount:double,product_code:string,card_type:string,"
        "email_domain:string,is_fraud:boolean>"
    )
    assert [c for c in fulfillment.columns] == marts.FULFILLMENT_COLUMNS
    assert dict(fulfillment.dtypes)["days_late"] == "int"


def test_staging_drops_null_keys_only(spark):
    o, p, f, _ = models(spark)
    assert o.count() == 10
    assert p.count() == 7  # the orphan stays in staging; the NULL id is dropped
    assert f.count() == 39
    assert f.filter(F.col("is_fraud").isNull()).count() == 0


def test_payment_amount_is_64_bit(spark):
    _, p, _, _ = models(spark)
    assert p.filter(F.col("order_id") == "o02").first()["payment_amount"] == 104997.88


def test_fulfillment_fan_out_and_status(spark):
    _, _, _, fulfillment = models(spark)
    rows = fulfillment.collect()
    assert len(rows) == 13  # o01 x2, o08 x3, others x1; orphan payment lost
    for r in rows:
        assert (r["delivery_status"], r["days_late"]) == fx.EXPECTED_STATUS[r["order_id"]]
    unpaid = [r for r in rows if r["order_id"] == "o05"][0]
    assert unpaid["payment_amount"] is None and unpaid["payment_type"] is None


def test_shipment_delays_categories_and_order(spark):
    _, _, _, fulfillment = models(spark)
    delays = marts.mart_shipment_delays(fulfillment).collect()
    assert len(delays) == 8
    cats = {r["order_id"]: r["delay_category"] for r in delays}
    assert cats == {"o03": "none", "o04": "minor", "o05": "minor", "o06": "moderate", "o07": "moderate",
                    "o08": "critical"}
    keys = [(-r["days_late"], r["order_id"]) for r in delays]
    assert keys == sorted(keys)


def test_fraud_signals_exact_rounding(spark):
    _, _, f, _ = models(spark)
    rows = marts.mart_fraud_signals(f).collect()
    got = {(r["product_code"], r["card_type"]): r for r in rows}
    assert got[("C", "visa")]["fraud_rate_pct"] == Decimal("50.00")
    assert got[("C", "visa")]["avg_transaction_amount"] == Decimal("1.01")  # 1.005 rounds up
    assert got[("W", "mastercard")]["fraud_rate_pct"] == Decimal("25.00")
    assert got[("W", "mastercard")]["avg_transaction_amount"] == Decimal("20.00")
    assert got[("W", "visa")]["total_transactions"] == 32
    assert got[("W", "visa")]["fraud_rate_pct"] == Decimal("3.13")
    assert got[("W", None)]["avg_transaction_amount"] is None
    rates = [r["fraud_rate_pct"] for r in rows]
    assert rates == sorted(rates, reverse=True)


def test_exact_rate_examples(spark):
    from supplyline.functions.expressions import exact_rate_pct

    df = spark.createDataFrame([(23, 160), (201, 20000)], "k bigint, n bigint")
    got = [r[0] for r in df.select(exact_rate_pct("k", "n")).collect()]
    assert got == [Decimal("14.38"), Decimal("1.01")]


def test_kpi_summary_unfiltered(spark):
    _, _, f, fulfillment = models(spark)
    delays = marts.late_rows(fulfillment)
    signals = marts.fraud_signals(f, ["product_code", "card_type"])
    row = metrics.kpi_summary(fulfillment, delays, signals).first()
    assert row["total_orders"] == 13
    assert row["on_time_orders"] == 3
    assert row["on_time_rate"] == 23.1
    assert row["vs_target"] == -56.9
    assert row["late_orders"] == 8
    assert row["late_pct"] == 61.5
    assert row["critical_delays"] == 3
    assert row["avg_fraud_rate"] == 19.5


def test_kpi_summary_filters_reach_only_fulfillment(spark):
    _, _, f, fulfillment = models(spark)
    delays = marts.late_rows(fulfillment)
    signals = marts.fraud_signals(f, ["product_code", "card_type"])
    filtered = filters.filter_orders(fulfillment, dt.date(2018, 1, 7), dt.date(2018, 1, 31))
    row = metrics.kpi_summary(filtered, delays, signals).first()
    assert row["total_orders"] == 5
    assert row["on_time_rate"] == 20.0
    assert row["late_orders"] == 4
    assert row["critical_delays"] == 3
    assert row["avg_fraud_rate"] == 19.5
    empty = filters.filter_orders(fulfillment, dt.date(2019, 1, 1), dt.date(2019, 12, 31))
    assert metrics.kpi_summary(empty, delays, signals).count() == 0
    assert filters.empty_selection(empty).first()["is_empty"] is True
    no_status = filters.filter_orders(fulfillment, statuses=[])
    assert no_status.count() == 13


def test_weekly_breakdown_severity_trend(spark):
    _, _, f, fulfillment = models(spark)
    weekly = [(r[0], r[1], r[2]) for r in metrics.weekly_order_volume(fulfillment).collect()]
    assert (dt.date(2018, 1, 7), "on_time", 3) in weekly
    assert (dt.date(2018, 1, 14), "late", 3) in weekly
    assert (dt.date(2018, 2, 4), "late", 5) in weekly
    assert (dt.date(2018, 2, 4), "not_delivered", 2) in weekly
    assert sum(r[2] for r in weekly) == 13
    breakdown = [(r[0], r[1]) for r in metrics.delivery_breakdown(fulfillment).collect()]
    assert breakdown == [("late", 8), ("on_time", 3), ("not_delivered", 2)]
    share = metrics.delivery_share(metrics.delivery_breakdown(fulfillment)).collect()
    assert abs(sum(r["share_pct"] for r in share) - 100.0) < 1e-9
    sev = [(r[0], r[1], r[2]) for r in metrics.delay_severity(marts.late_rows(fulfillment)).collect()]
    assert sev == [("critical", 3, 7.0), ("minor", 2, 1.5), ("moderate", 2, 4.5), ("none", 1, 0.0)]
    monthly = [(r[0], r[1], r[2]) for r in metrics.monthly_on_time_rate(fulfillment).collect()]
    assert monthly == [("2018-01", 42.9, 80.0), ("2018-02", 0.0, 80.0)]


def test_fraud_by_card_type_is_unweighted(spark):
    _, _, f, _ = models(spark)
    rows = metrics.fraud_by_card_type(marts.fraud_signals(f, ["product_code", "card_type"])).collect()
    assert [r["card_type"] for r in rows] == ["visa", "mastercard"]
    assert abs(rows[0]["fraud_rate"] - 26.565) < 1e-9 and rows[0]["total"] == 34
    assert rows[1]["fraud_rate"] == 25.0 and rows[1]["total"] == 4


def test_date_bounds_preview_select(spark):
    _, _, _, fulfillment = models(spark)
    b = metrics.order_date_bounds(fulfillment).first()
    assert b["min_order_date"] == fx.ts("2018-01-01 00:00:00")
    assert b["max_order_date"] == fx.ts("2018-02-04 09:00:00")
    prev = filters.order_preview(fulfillment, n=5)
    assert prev.columns == filters.PREVIEW_COLUMNS
    assert prev.collect() == filters.order_preview(fulfillment, n=5).collect()
    assert prev.count() == 5
    sel = filters.select_available(fulfillment, ["order_id", "carrier_name", "days_late"])
    assert sel.columns == ["order_id", "days_late"]


def test_round_percent_matches_python(spark):
    from supplyline.functions.expressions import round_percent

    pairs = [(1, 16), (1, 2000), (3, 2000), (23, 160), (1, 3), (2, 3), (1234, 1000)]
    df = spark.createDataFrame(pairs, "k bigint, n bigint")
    got = [r[0] for r in df.select(round_percent(F.col("k") / F.col("n") * 100.0)).collect()]
    assert got == [round(k / n * 100, 1) for k, n in pairs]


def test_malformed_time_fails(spark):
    import pytest

    bad = spark.createDataFrame([("o1", "c", "delivered", "not a date", None, None, None, None)],
                                ", ".join(f"{c} string" for c in fx.RAW_ORDER_COLUMNS))
    with pytest.raises(Exception):
        staging.stg_orders(bad).collect()
