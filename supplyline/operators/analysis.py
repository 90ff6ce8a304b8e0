"""Further analyses over the staged models and marts.

All of these are grouped aggregates or semi/anti joins: each shuffles once
on its grouping key after a map-side partial aggregate, so a hot customer,
seller or card contributes one partial row per task rather than all of its
raw rows to a single reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (
    LATE,
    calendar_date,
    day_difference,
    days_late,
    delivery_status,
    fraud_flag,
    month_label,
    round_percent,
)
from ..sources.tables import position_struct
from .marts import fraud_signals

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def lead_days(order_date="order_date", delivered_date="delivered_date"):
    """Purchase-to-delivery time in days (seconds / 86400); negative values stay."""
    return F.timestamp_diff("SECOND", F.col(order_date), F.col(delivered_date)) / F.lit(float(SECONDS_PER_DAY))


# Orders and payments -------------------------------------------------------


def order_payment_totals(stg_payments: DataFrame) -> DataFrame:
    """One row per paid order: payments, total paid and most installments."""
    return stg_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_count"),
        F.sum("payment_amount").alias("total_paid"),
        F.max("payment_installments").alias("max_installments"),
    )


def orders_without_payment(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Distinct staged orders with no payment, with their number of order rows.

    A left anti join reads only the payment ids; the counting aggregate runs
    after it, on the few unpaid orders.
    """
    unpaid = stg_orders.select("order_id").join(stg_payments.select("order_id"), "order_id", "left_anti")
    return unpaid.groupBy("order_id").agg(F.count(F.lit(1)).alias("order_rows"))


def orphan_payments(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Staged payments whose order id matches no staged order row."""
    return stg_payments.join(stg_orders.select("order_id"), "order_id", "left_anti").select(
        "order_id", "payment_type", "payment_installments", "payment_amount"
    )


def payment_type_summary(stg_payments: DataFrame) -> DataFrame:
    """Per payment type: payments, distinct orders, amount paid, mean installments."""
    return stg_payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum("payment_amount").alias("total_amount"),
        F.avg("payment_installments").alias("avg_installments"),
    )


def late_rate_by_payment_type(fulfillment: DataFrame) -> DataFrame:
    """Share of late fulfillment rows per payment type (NULL = unpaid rows)."""
    g = fulfillment.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("row_count"), F.count_if(F.col("delivery_status") == LATE).alias("late_rows")
    )
    return g.withColumn(
        "late_pct", round_percent(F.col("late_rows").cast("double") / F.col("row_count").cast("double") * 100.0)
    )


# Delivery -------------------------------------------------------------------


def delay_severity_by_month(delays: DataFrame) -> DataFrame:
    """Rows and mean days late per order month and delay category."""
    return delays.groupBy(month_label("order_date").alias("month"), "delay_category").agg(
        F.count(F.lit(1)).alias("row_count"), F.avg("days_late").alias("avg_days_late")
    )


def delivery_gap_histogram(stg_orders: DataFrame) -> DataFrame:
    """Rows per calendar-day gap between delivery and promise (early is negative)."""
    rows = stg_orders.filter(F.col("delivered_date").isNotNull() & F.col("estimated_date").isNotNull())
    gap = day_difference(calendar_date("delivered_date"), calendar_date("estimated_date")).cast("int")
    return rows.groupBy(gap.alias("gap_days")).agg(F.count(F.lit(1)).alias("row_count"))


def order_status_counts(latest_orders: DataFrame) -> DataFrame:
    """Orders per status, each order counted once in its latest exported state."""
    return latest_orders.groupBy("order_status").agg(F.count(F.lit(1)).alias("orders"))


def _order_late_flags(stg_orders: DataFrame) -> DataFrame:
    """One row per (customer, order): is any row late, first and last order time."""
    late = (delivery_status("delivered_date", "estimated_date") == LATE).cast("int")
    return stg_orders.groupBy("customer_id", "order_id").agg(
        F.max(late).alias("_late"), F.min("order_date").alias("_first"), F.max("order_date").alias("_last")
    )


def customer_late_history(stg_orders: DataFrame) -> DataFrame:
    """Per customer: distinct orders, late orders, first and last order time.

    Two aggregation levels: (customer, order) first, so repeated rows and
    re-exported versions count once, then per customer. The second level is
    partially aggregated per task, so the customer group that places a large
    share of all orders is merged from per-task partial rows.
    """
    per_order = _order_late_flags(stg_orders.filter(F.col("customer_id").isNotNull()))
    return per_order.groupBy("customer_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("_late").cast("bigint").alias("late_orders"),
        F.min("_first").alias("first_order_date"),
        F.max("_last").alias("last_order_date"),
    )


def seller_delay_rates(order_items: DataFrame, stg_orders: DataFrame) -> DataFrame:
    """Per seller: distinct orders with a staged order row, how many were late, and the share.

    The order-level late flag is computed once per order (any late row), then
    joined to the distinct (seller, order) pairs of the order lines. The join
    is on ``order_id``, a uniform key, so the seller holding a large share of
    lines does not skew it; the final per-seller count is partially
    aggregated.
    """
    late = (delivery_status("delivered_date", "estimated_date") == LATE).cast("int")
    order_late = stg_orders.groupBy("order_id").agg(F.max(late).alias("_late"))
    pairs = order_items.select("seller_id", "order_id").distinct()
    joined = pairs.join(order_late, "order_id", "inner")
    g = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("_late").cast("bigint").alias("late_orders")
    )
    return g.withColumn("late_pct", F.col("late_orders").cast("double") / F.col("orders").cast("double") * 100.0)


def carrier_delay_rates(shipments: DataFrame, stg_orders: DataFrame, critical: int = 7) -> DataFrame:
    """Per carrier: distinct orders with a staged order row, how many were late or critically late, worst share first.

    Carrier names are compared without case and surrounding white space; NULL
    is a carrier of its own. Orders are flagged once each and joined on their
    uniform id, so a carrier with most parcels does not skew the join.
    """
    late = delivery_status("delivered_date", "estimated_date") == LATE
    is_critical = late & (days_late("delivered_date", "estimated_date") >= critical)
    flags = stg_orders.groupBy("order_id").agg(
        F.max(late.cast("int")).alias("_late"), F.max(is_critical.cast("int")).alias("_critical"))
    carrier = F.lower(F.regexp_replace("carrier_name", r"^\s+|\s+$", ""))
    rows = shipments.select(carrier.alias("carrier"), "order_id").distinct().join(flags, "order_id")
    rates = rows.groupBy("carrier").agg(
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("_late"), F.lit(0)).alias("late_orders"),
        F.coalesce(F.sum("_critical"), F.lit(0)).alias("critical_orders"),
    )
    late_pct = F.col("late_orders").cast("double") / F.col("orders").cast("double") * 100.0
    return rates.withColumn("late_pct", late_pct).orderBy(F.desc("late_pct"), "carrier")


def payment_reconciliation(order_items: DataFrame, order_payments: DataFrame) -> DataFrame:
    """Per order: cost of its lines, sum of its payments, and what was paid too much (negative: too little).

    A line or payment exported twice counts once. Amounts are rounded to cents
    and summed exactly. Each side is shuffled once by order id, which serves
    its de-duplication, its sums and the join of both.
    """

    def cents(name: str):
        return F.round(name, 2).cast("decimal(18,2)")

    def total(rows: DataFrame, keys: list[str], amount, name: str) -> DataFrame:
        distinct = rows.repartition("order_id").dropDuplicates(keys)
        return distinct.groupBy("order_id").agg(F.sum(amount).cast("decimal(18,2)").alias(name))

    lines = order_items.select("order_id", "order_item_id", "price", "freight_value")
    payments = order_payments.select("order_id", "payment_sequential", "payment_value").dropna(
        subset=["order_id", "payment_value"])
    due = total(lines, ["order_id", "order_item_id"], cents("price") + cents("freight_value"), "due")
    paid = total(payments, payments.columns, cents("payment_value"), "paid")
    nothing = F.lit(0).cast("decimal(18,2)")
    difference = F.coalesce("paid", nothing) - F.coalesce("due", nothing)
    return due.join(paid, "order_id", "full").withColumn("difference", difference.cast("decimal(18,2)"))


def order_item_summary(order_items: DataFrame) -> DataFrame:
    """Per order: lines, distinct sellers, goods value and freight; a repeated line counts once.

    Hashing the lines on ``order_id`` once satisfies the line de-duplication,
    the distinct-seller count and the per-order sums, so the whole summary
    costs one shuffle (order ids are uniform keys).
    """
    lines = order_items.repartition("order_id").dropDuplicates(["order_id", "order_item_id"])
    return lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_distinct("seller_id").alias("seller_count"),
        F.sum("price").alias("total_price"),
        F.sum("freight_value").alias("total_freight"),
    )


# Fraud ---------------------------------------------------------------------


def normalized_domain(col="email_domain"):
    """Mail domain without surrounding white space, lower-cased."""
    return F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def fraud_signals_by_email_domain(stg_fraud: DataFrame) -> DataFrame:
    """Fraud signals per normalized purchaser mail domain (NULL its own group)."""
    return fraud_signals(stg_fraud.withColumn("domain", normalized_domain("email_domain")), ["domain"])


def keyed_transactions(raw_fraud: DataFrame) -> DataFrame:
    """Raw card transactions with an id, plus the staged fraud flag."""
    return raw_fraud.filter(F.col("TransactionID").isNotNull()).withColumn("_is_fraud", fraud_flag("isFraud"))


def fraud_signals_by_card_category(raw_fraud: DataFrame) -> DataFrame:
    """Fraud signals per product code and card category (debit, credit, charge card)."""
    tx = keyed_transactions(raw_fraud).select(
        F.col("ProductCD").alias("product_code"),
        F.col("card6").alias("card_category"),
        F.col("TransactionAmt").alias("transaction_amount"),
        F.col("_is_fraud").alias("is_fraud"),
    )
    return fraud_signals(tx, ["product_code", "card_category"])


def fraud_trend_weekly(raw_fraud: DataFrame) -> DataFrame:
    """Fraud counts and exact rates per whole week of transaction time and product code."""
    tx = keyed_transactions(raw_fraud).select(
        F.floor(F.col("TransactionDT") / F.lit(SECONDS_PER_WEEK)).cast("bigint").alias("week"),
        F.col("ProductCD").alias("product_code"),
        F.col("TransactionAmt").alias("transaction_amount"),
        F.col("_is_fraud").alias("is_fraud"),
    )
    return fraud_signals(tx, ["week", "product_code"]).drop("avg_transaction_amount")


def first_record_per_key(df: DataFrame, key: str) -> DataFrame:
    """The first row in stored order for each non-NULL key.

    ``df`` carries the stored position columns; ``min_by`` over the position
    keeps whole rows with a partial aggregate per task, so each task forwards
    at most one row per key.
    """
    cols = [c for c in df.columns if c != key and not c.startswith("_source_")]
    rec = F.struct(*[F.col(c) for c in cols])
    first = df.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min_by(rec, position_struct()).alias("_r"))
    return first.select(key, *[F.col(f"_r.{c}").alias(c) for c in cols])
