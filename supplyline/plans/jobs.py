"""Ready-to-run jobs over a data folder: ``job(spark, folder) -> DataFrame``.

Each job reads the raw tables of ``folder`` (one ``{table}.parquet`` per
table), builds the models it needs and returns the lazy result. Parameters
take the dashboard's defaults; callers wanting others use the operators
directly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import expressions
from ..models import delivery, demand, fraud, segments
from ..operators import analysis, baskets, changes, filters, graph, marts, metrics, periods, quality, sketches, staging, temporal, windows
from ..operators import delivery as delivery_times
from ..sources import sinks
from ..sources.tables import read_table
from ..session import shared_dir
from . import dashboard, incremental, pipeline
from .models import Models

# Date range and statuses of the sample dashboard filter.
SAMPLE_FILTER = {"start": dt.date(2023, 3, 1), "end": dt.date(2023, 5, 31), "statuses": ["late", "not_delivered"]}


def stg_orders(spark: SparkSession, folder: str) -> DataFrame:
    return Models(spark, folder).stg_orders


def stg_payments(spark: SparkSession, folder: str) -> DataFrame:
    return Models(spark, folder).stg_payments


def stg_fraud(spark: SparkSession, folder: str) -> DataFrame:
    return Models(spark, folder).stg_fraud


def mart_order_fulfillment(spark: SparkSession, folder: str) -> DataFrame:
    return Models(spark, folder).fulfillment


def mart_shipment_delays(spark: SparkSession, folder: str) -> DataFrame:
    return Models(spark, folder).mart_shipment_delays


def mart_fraud_signals(spark: SparkSession, folder: str) -> DataFrame:
    return Models(spark, folder).mart_fraud_signals


def monthly_on_time_rate(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.monthly_on_time_rate(filters.filter_orders(Models(spark, folder).fulfillment))


def kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Headline figures; the fulfillment join runs once, through the page cube."""
    m = Models(spark, folder)
    cube = dashboard.stored_cube(m.fulfillment)
    return dashboard.cube_kpis(dashboard.filter_cube(cube), cube, m.signals)


def key_insights(spark: SparkSession, folder: str) -> DataFrame:
    """The dashboard's key insights, computed instead of written by hand."""
    m = Models(spark, folder)
    return dashboard.key_insights(m.fulfillment, m.signals)


def weekly_order_volume(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.weekly_order_volume(filters.filter_orders(Models(spark, folder).fulfillment))


def delivery_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.delivery_breakdown(filters.filter_orders(Models(spark, folder).fulfillment))


def delivery_share(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.delivery_share(delivery_breakdown(spark, folder))


def delay_severity(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.delay_severity(Models(spark, folder).delays)


def fraud_by_card_type(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.fraud_by_card_type(Models(spark, folder).signals)


def top_delayed_orders(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.top_delayed_orders(Models(spark, folder).delays, k=100)


def order_date_bounds(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.order_date_bounds(Models(spark, folder).fulfillment)


def filter_orders(spark: SparkSession, folder: str) -> DataFrame:
    return filters.filter_orders(Models(spark, folder).fulfillment, **SAMPLE_FILTER)


def empty_selection(spark: SparkSession, folder: str) -> DataFrame:
    """Is the selection of a year without orders empty? (It is: orders start in 2022.)"""
    f = filters.filter_orders(Models(spark, folder).fulfillment, dt.date(2019, 1, 1), dt.date(2019, 12, 31), [])
    return filters.empty_selection(f)


def select_available(spark: SparkSession, folder: str) -> DataFrame:
    wanted = ["order_id", "carrier_name", "days_late", "payment_type", "delivery_status"]
    return filters.select_available(Models(spark, folder).fulfillment, wanted)


def order_preview(spark: SparkSession, folder: str) -> DataFrame:
    return filters.order_preview(filters.filter_orders(Models(spark, folder).fulfillment), n=500)


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order rows without an order id."""
    return quality.check_not_null(Models(spark, folder).raw("orders"), "order_id")


def check_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids that repeat among staged payments."""
    return quality.check_unique(Models(spark, folder).stg_payments, "order_id")


def check_accepted_values(spark: SparkSession, folder: str) -> DataFrame:
    """Staged card networks other than visa and mastercard."""
    return quality.check_accepted_values(Models(spark, folder).stg_fraud, "card_type", ["visa", "mastercard"])


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    m = Models(spark, folder)
    models = {
        "stg_orders": m.stg_orders,
        "stg_payments": m.stg_payments,
        "stg_fraud": m.stg_fraud,
        "mart_order_fulfillment": m.fulfillment,
        "mart_shipment_delays": m.delays,
        "mart_fraud_signals": m.signals,
    }
    return quality.quality_report(models)


def latest_order_versions(spark: SparkSession, folder: str) -> DataFrame:
    return staging.latest_order_versions(Models(spark, folder).raw("orders", with_position=True))



# Further analyses -----------------------------------------------------------


def order_payment_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.order_payment_totals(Models(spark, folder).stg_payments)


def orders_without_payment(spark: SparkSession, folder: str) -> DataFrame:
    m = Models(spark, folder)
    return analysis.orders_without_payment(m.stg_orders, m.stg_payments)


def orphan_payments(spark: SparkSession, folder: str) -> DataFrame:
    m = Models(spark, folder)
    return analysis.orphan_payments(m.stg_orders, m.stg_payments)


def payment_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.payment_type_summary(Models(spark, folder).stg_payments)


def late_rate_by_payment_type(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.late_rate_by_payment_type(Models(spark, folder).fulfillment)


def delay_severity_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.delay_severity_by_month(Models(spark, folder).delays)


def delivery_gap_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.delivery_gap_histogram(Models(spark, folder).stg_orders)


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.order_status_counts(latest_order_versions(spark, folder))


def customer_late_history(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.customer_late_history(Models(spark, folder).stg_orders)


def seller_delay_rates(spark: SparkSession, folder: str) -> DataFrame:
    m = Models(spark, folder)
    return analysis.seller_delay_rates(m.raw("items"), m.stg_orders)


def carrier_delay_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Carriers ranked by the share of their orders that arrive late."""
    return analysis.carrier_delay_rates(read_table(spark, folder, "order_shipments"), Models(spark, folder).stg_orders)


def payment_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """What each order's lines cost against what was paid for it."""
    m = Models(spark, folder)
    return analysis.payment_reconciliation(m.raw("items"), m.raw("payments"))


def order_item_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.order_item_summary(Models(spark, folder).raw("items"))


def fraud_signals_by_email_domain(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.fraud_signals_by_email_domain(Models(spark, folder).stg_fraud)


def fraud_signals_by_card_category(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.fraud_signals_by_card_category(Models(spark, folder).raw("fraud"))


def fraud_trend_weekly(spark: SparkSession, folder: str) -> DataFrame:
    return analysis.fraud_trend_weekly(Models(spark, folder).raw("fraud"))


def _delivered_leads(spark: SparkSession, folder: str) -> DataFrame:
    rows = Models(spark, folder).stg_orders.filter(
        F.col("order_date").isNotNull() & F.col("delivered_date").isNotNull()
    )
    return rows.select(expressions.month_label("order_date").alias("month"),
                       analysis.lead_days().alias("lead_days"))


def delivery_lead_time_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per order month: delivered rows, mean, exact median and maximum lead time in days."""
    stats = sketches.exact_stats_by(_delivered_leads(spark, folder), ["month"], "lead_days")
    return stats.select("month", F.col("count").alias("delivered_rows"), F.col("mean").alias("mean_lead_days"),
                        F.col("median").alias("median_lead_days"), F.col("max").alias("max_lead_days"))


def approx_lead_time_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    q = sketches.approx_quantiles_by(
        _delivered_leads(spark, folder), ["month"], "lead_days", [0.5, 0.9, 0.99],
        ["p50_lead_days", "p90_lead_days", "p99_lead_days"],
    )
    return q.withColumnRenamed("n", "delivered_rows")


def approx_distinct_customers_by_month(spark: SparkSession, folder: str) -> DataFrame:
    rows = Models(spark, folder).stg_orders.filter(
        F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()
    )
    d = sketches.approx_distinct_by(rows.withColumn("month", expressions.month_label("order_date")), ["month"], "customer_id")
    return d.select("month", F.col("rows").alias("order_rows"), F.col("approx_distinct").alias("approx_customers"))


def approx_amount_quantiles_by_product(spark: SparkSession, folder: str) -> DataFrame:
    tx = analysis.keyed_transactions(Models(spark, folder).raw("fraud")).withColumnRenamed(
        "ProductCD", "product_code"
    )
    return sketches.approx_quantiles_by(
        tx, ["product_code"], "TransactionAmt", [0.25, 0.5, 0.75, 0.95],
        ["p25_amount", "p50_amount", "p75_amount", "p95_amount"],
    )


def heavy_hitter_cards(spark: SparkSession, folder: str) -> DataFrame:
    tx = analysis.keyed_transactions(Models(spark, folder).raw("fraud"))
    return sketches.heavy_hitters(tx, "card1", k=20)


def stratified_transaction_sample(spark: SparkSession, folder: str) -> DataFrame:
    """About 1% of product W and 5% of every other product (NULL included), seed 42."""
    raw = Models(spark, folder).raw("fraud", with_position=True)
    keyed = raw.filter(F.col("TransactionID").isNotNull())
    return sketches.stratified_sample(keyed, "ProductCD", {"W": 0.01}, default=0.05, seed=42)


def card_velocity_24h(spark: SparkSession, folder: str) -> DataFrame:
    return windows.card_velocity_24h(Models(spark, folder).raw("fraud"))


def customer_order_gaps(spark: SparkSession, folder: str) -> DataFrame:
    return windows.customer_order_gaps(Models(spark, folder).stg_orders)


def rolling_late_share_7d(spark: SparkSession, folder: str) -> DataFrame:
    return windows.rolling_late_share_7d(Models(spark, folder).fulfillment)


# Delivery times, histories and periods ------------------------------------------


def _latest_orders(spark: SparkSession, folder: str) -> DataFrame:
    return staging.latest_order_versions(Models(spark, folder).raw("orders", with_position=True))


def delivery_time_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of orders still undelivered n days after purchase, open orders included."""
    return delivery_times.delivery_time_survival(_latest_orders(spark, folder))


def late_order_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The stage in which late orders lose their time, by month."""
    raw = Models(spark, folder).raw("orders", with_position=True)
    return delivery_times.late_order_causes(incremental.latest_per_key(raw, "order_id"))


def late_share_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Per seller, the day on which its share of late orders changed most."""
    return delivery_times.late_share_changes(Models(spark, folder).raw("items"), _latest_orders(spark, folder))


def last_fraud_before(spark: SparkSession, folder: str) -> DataFrame:
    """Every card transaction with the same card's latest earlier fraud."""
    return temporal.last_fraud_before(Models(spark, folder).raw("fraud"))


def overlapping_encounters(spark: SparkSession, folder: str) -> DataFrame:
    """Encounters of one patient that overlap in time, to check them for double billing."""
    return temporal.overlapping_encounters(Models(spark, folder).raw("encounters"))


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of products that are often ordered together."""
    return baskets.products_bought_together(Models(spark, folder).raw("items"))


def customers_in_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers of every run of months, from stored summaries of single days."""
    place = shared_dir(spark, "customer-days")
    periods.store_customer_days(Models(spark, folder).stg_orders, place)
    return periods.customers_between_months(spark, place)


# Loading and publishing -------------------------------------------------------


def load_raw_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Load the six raw tables of ``folder`` into tables ``raw_{name}``; rows written per table."""
    m = Models(spark, folder)
    datasets = {name: m.raw(name) for name in pipeline.SOURCE_NAMES}
    return pipeline.load_raw_tables(spark, datasets, shared_dir(spark, "warehouse"))


def refresh_views(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw tables of ``folder``, then re-create the six model views over them."""
    load_raw_tables(spark, folder)
    return pipeline.refresh_views(spark)


def publish_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the three marts of ``folder`` as tables in schema ``staging``."""
    m = Models(spark, folder)
    frames = {"mart_order_fulfillment": m.fulfillment, "mart_shipment_delays": m.mart_shipment_delays,
              "mart_fraud_signals": m.mart_fraud_signals}
    return pipeline.publish_marts(spark, frames, shared_dir(spark, "serving"))


# Quarantine, graph and models ------------------------------------------------


def quarantine_invalid_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Split raw orders into a clean staged table and a quarantine table with reasons; return the latter."""
    clean, rejected = staging.split_valid_orders(Models(spark, folder).raw("orders"))
    root = shared_dir(spark, "quarantine")
    sinks.table_sink(clean, "clean_orders", path=f"{root}/clean_orders")
    sinks.table_sink(rejected, "quarantined_orders", path=f"{root}/quarantined_orders")
    spark.catalog.refreshTable("quarantined_orders")
    return spark.table("quarantined_orders")


def card_email_components(spark: SparkSession, folder: str) -> DataFrame:
    return graph.card_email_components(Models(spark, folder).raw("fraud"))


def fraud_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Scores for the held-out period from a model trained on earlier transactions."""
    return fraud.fraud_classifier(Models(spark, folder).raw("fraud"), shared_dir(spark, "fraud-model"))


def late_delivery_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Late scores for orders from the holdout date on, from a model trained on earlier orders."""
    m = Models(spark, folder)
    latest = staging.latest_order_versions(m.raw("orders", with_position=True))
    return delivery.late_delivery_classifier(latest, m.raw("orders"), m.raw("items"), m.stg_payments,
                                             shared_dir(spark, "delivery-model"))


def transaction_segments(spark: SparkSession, folder: str) -> DataFrame:
    return segments.transaction_segments(Models(spark, folder).raw("fraud"), shared_dir(spark, "segments-model"))


def segment_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean amount and fraud share of each behaviour segment of card transactions."""
    return segments.segment_profile(transaction_segments(spark, folder))


def product_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines expected per product in the next quarter, beside those that came."""
    return demand.product_demand_forecast(Models(spark, folder).raw("items"), shared_dir(spark, "demand-model"))


def order_change_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every insert and update of each order over its repeated exports."""
    return changes.change_log(Models(spark, folder).raw("orders", with_position=True), "order_id")


def dashboard_figures(spark: SparkSession, folder: str) -> DataFrame:
    """Every figure of one dashboard refresh with the sample filter, as long-format rows."""
    m = Models(spark, folder)
    figs = dashboard.dashboard_figures(m.fulfillment, m.signals, **SAMPLE_FILTER)
    return dashboard.figures_long(figs, figs["kpis"])


# Single operators over the tables ---------------------------------------------
# Each building block of the marts and the page, applied on its own to the
# tables, so it can be run and checked in isolation.


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The raw order export read as a Parquet dataset by name."""
    return sinks.parquet_scan(spark, folder, "supply_orders.parquet")


def parquet_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write the raw order export to the lake as ``raw/orders`` (replacing it) and read it back."""
    root = f"{shared_dir(spark, 'lake')}/raw"
    sinks.parquet_sink(Models(spark, folder).raw("orders"), root, "orders")
    return sinks.parquet_scan(spark, root, "orders")


def table_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw payments into table ``raw_payments`` and read the whole table back."""
    sinks.table_sink(Models(spark, folder).raw("payments"), "raw_payments",
                     path=f"{shared_dir(spark, 'warehouse')}/raw_payments")
    spark.catalog.refreshTable("raw_payments")
    return sinks.table_scan(spark, "raw_payments")


def drop_null_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payments whose order id is present."""
    return staging.drop_null_keys(Models(spark, folder).raw("payments"), "order_id")


def join_order_payments(spark: SparkSession, folder: str) -> DataFrame:
    """Staged orders left-joined to their payments, before status columns are added."""
    m = Models(spark, folder)
    return marts.join_order_payments(m.stg_orders, m.stg_payments)


def _order_times(spark: SparkSession, folder: str) -> DataFrame:
    return Models(spark, folder).stg_orders.select("order_id", "order_date", "delivered_date", "estimated_date")


def delivery_status(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged order row's delivery status."""
    return _order_times(spark, folder).select(
        "order_id", expressions.delivery_status("delivered_date", "estimated_date").alias("delivery_status")
    )


def days_late(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged order row's calendar days past the promise (0 unless late)."""
    return _order_times(spark, folder).select(
        "order_id", expressions.days_late("delivered_date", "estimated_date").alias("days_late")
    )


def delay_category(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged order row's delay category from its days late."""
    d = expressions.days_late("delivered_date", "estimated_date")
    return _order_times(spark, folder).select(
        "order_id", d.alias("days_late"), expressions.delay_category(d).alias("delay_category")
    )


def filter_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Fulfillment rows ordered in the sample date range, any status."""
    return filters.filter_date_range(Models(spark, folder).fulfillment, SAMPLE_FILTER["start"],
                                     SAMPLE_FILTER["end"])


def filter_statuses(spark: SparkSession, folder: str) -> DataFrame:
    """Fulfillment rows with the sample statuses, any date."""
    return filters.filter_statuses(Models(spark, folder).fulfillment, SAMPLE_FILTER["statuses"])


def limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 500 fulfillment rows in a fixed order of all columns."""
    return filters.limit_rows(Models(spark, folder).fulfillment, 500)


def fraud_count(spark: SparkSession, folder: str) -> DataFrame:
    """Flagged transactions per product code and card network."""
    return Models(spark, folder).signals.select("product_code", "card_type", "fraud_count")


def fraud_rate_pct(spark: SparkSession, folder: str) -> DataFrame:
    """Exact fraud rate per product code and card network."""
    return Models(spark, folder).signals.select("product_code", "card_type", "fraud_rate_pct")


def avg_transaction_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Exact mean amount per product code and card network."""
    return Models(spark, folder).signals.select("product_code", "card_type", "avg_transaction_amount")


def kpi_total_orders(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.kpi_total_orders(Models(spark, folder).fulfillment)


def kpi_on_time(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.kpi_on_time(Models(spark, folder).fulfillment)


def kpi_late(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.kpi_late(Models(spark, folder).fulfillment)


def kpi_critical_delays(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.kpi_critical_delays(Models(spark, folder).delays)


def kpi_avg_fraud_rate(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.kpi_avg_fraud_rate(Models(spark, folder).signals)


def parse_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Raw order purchase times typed as timestamps without zone."""
    raw = Models(spark, folder).raw("orders")
    return raw.select("order_id", expressions.parse_timestamp("order_purchase_timestamp").alias("order_date"))


def parse_amount(spark: SparkSession, folder: str) -> DataFrame:
    """Raw payment values as 64-bit amounts."""
    raw = Models(spark, folder).raw("payments")
    return raw.select("order_id", expressions.parse_amount("payment_value").alias("payment_amount"))


def fraud_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction's fraud label as a never-NULL flag."""
    raw = Models(spark, folder).raw("fraud")
    return raw.select("TransactionID", expressions.fraud_flag("isFraud").alias("is_fraud"))


def calendar_date(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged order's purchase day."""
    return _order_times(spark, folder).select("order_id", expressions.calendar_date("order_date").alias("order_day"))


def day_difference(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days from purchase to delivery for delivered staged orders."""
    t = _order_times(spark, folder).filter(F.col("delivered_date").isNotNull())
    days = expressions.day_difference(expressions.calendar_date("delivered_date"),
                                      expressions.calendar_date("order_date"))
    return t.select("order_id", days.alias("days"))


def round_decimal(spark: SparkSession, folder: str) -> DataFrame:
    """Mean payment per payment type rounded to cents, halves away from zero."""
    p = Models(spark, folder).stg_payments
    g = p.groupBy("payment_type").agg(
        F.sum(expressions.amount_as_decimal("payment_amount")).alias("_s"), F.count("payment_amount").alias("_n")
    )
    return g.select("payment_type", expressions.exact_mean("_s", "_n").alias("avg_payment"))


def round_percent(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each payment type among payments, rounded to one decimal as on the page."""
    p = Models(spark, folder).stg_payments
    total = p.count()
    share = F.count(F.lit(1)).cast("double") / F.lit(float(max(total, 1))) * F.lit(100.0)
    return p.groupBy("payment_type").agg(expressions.round_percent(share).alias("share_pct"))


def week_ending(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged order's week-ending Sunday."""
    return _order_times(spark, folder).select("order_id", expressions.week_ending("order_date").alias("week_ending"))


def month_label(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged order's purchase month as yyyy-MM."""
    return _order_times(spark, folder).select("order_id", expressions.month_label("order_date").alias("month"))


def sort_fraud_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud-signal groups, highest fraud rate first."""
    return marts.sort_fraud_signals(Models(spark, folder).signals)


def sort_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Late rows, longest delay first."""
    return marts.sort_delays(Models(spark, folder).delays)


def sort_card_types(spark: SparkSession, folder: str) -> DataFrame:
    """Card networks, riskiest first."""
    return metrics.fraud_by_card_type(Models(spark, folder).signals)


def sort_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Delivery statuses, most frequent first."""
    return metrics.delivery_breakdown(Models(spark, folder).fulfillment)


def sort_group_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Delay severity in ascending category order."""
    return metrics.delay_severity(Models(spark, folder).delays)


def load_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Write the six raw exports to the lake and report the rows each write produced."""
    m = Models(spark, folder)
    root = f"{shared_dir(spark, 'lake')}/raw"
    counts = {name: sinks.parquet_sink(m.raw(name), root, name) for name in pipeline.SOURCE_NAMES}
    return sinks.load_row_counts(spark, counts)
