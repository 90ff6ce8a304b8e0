"""Physical plans stay JVM-side, push filters into scans and read only needed columns."""

import pytest

from supplyline.plans import jobs
from supplyline.plans.expected_sql import available

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def scan_lines(df, table):
    return [ln for ln in plan_text(df).splitlines() if "FileScan parquet" in ln and f"{table}.parquet" in ln]


@pytest.mark.parametrize("name", available() + ["latest_order_versions", "order_preview", "top_delayed_orders",
                                                "stratified_transaction_sample", "approx_lead_time_quantiles",
                                                "quality_report", "delivery_lead_time_stats"])
def test_no_python_in_plan(spark, sf001, name):
    text = plan_text(getattr(jobs, name)(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES), name


def test_staging_filter_and_pruning_reach_scan(spark, sf001):
    lines = scan_lines(jobs.mart_order_fulfillment(spark, sf001), "supply_orders")
    assert lines, "orders scan missing"
    assert "IsNotNull(order_id)" in lines[0]
    assert "order_approved_at" not in lines[0] and "order_delivered_carrier_date" not in lines[0]
    pay = scan_lines(jobs.mart_order_fulfillment(spark, sf001), "order_payments")[0]
    assert "payment_sequential" not in pay and "payment_installments" not in pay


def test_fraud_mart_reads_five_columns(spark, sf001):
    line = scan_lines(jobs.mart_fraud_signals(spark, sf001), "card_transactions")[0]
    read_schema = line.split("ReadSchema: ")[1]
    for col in ["card1", "card6", "C1", "R_emaildomain", "TransactionDT"]:
        assert f"{col}:" not in read_schema
    assert "IsNotNull(TransactionID)" in line


def test_aggregates_are_partial_then_final(spark, sf001):
    text = plan_text(jobs.mart_fraud_signals(spark, sf001))
    assert text.count("HashAggregate") >= 2  # map-side partial aggregate before the shuffle


def test_delay_severity_has_no_global_sort(spark, sf001):
    text = plan_text(jobs.delay_severity(spark, sf001))
    # Only the final ordering of at most four categories is a global sort.
    assert text.count("rangepartitioning") <= 1


def test_card_velocity_partitions_by_card_and_bucket(spark, sf001):
    text = plan_text(jobs.card_velocity_24h(spark, sf001))
    assert "hashpartitioning(card1" in text and "_bucket" in text


def test_lead_time_stats_read_orders_once(spark, sf001):
    assert len(scan_lines(jobs.delivery_lead_time_stats(spark, sf001), "supply_orders")) == 1


def test_headline_figures_join_orders_to_payments_before_the_final_plan(spark, sf001):
    text = plan_text(jobs.kpi_summary(spark, sf001))
    assert "supply_orders.parquet" not in text and "order_payments.parquet" not in text
