"""The three marts: order fulfillment, shipment delays and fraud signals.

Semantics kept on purpose (they define the published numbers):

* The fulfillment mart is order x payment: payments are joined, not
  aggregated, so an order with three payments gives three rows, and repeated
  order rows multiply too. Orders without payment stay with NULL payment
  columns; payments without an order are lost.
* Delivery status compares full timestamps while days late compares calendar
  dates, so a late row can be late by 0 days.
* Fraud rates and mean amounts are exact decimals rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (
    LATE,
    amount_as_decimal,
    days_late,
    delay_category,
    delivery_status,
    exact_mean,
    exact_rate_pct,
)
from .staging import STG_ORDERS_COLUMNS

FULFILLMENT_COLUMNS = STG_ORDERS_COLUMNS + ["payment_amount", "payment_type", "delivery_status", "days_late"]
DELAY_COLUMNS = [
    "order_id",
    "customer_id",
    "order_date",
    "delivered_date",
    "estimated_date",
    "days_late",
    "delivery_status",
    "delay_category",
]


def join_order_payments(orders: DataFrame, payments: DataFrame) -> DataFrame:
    """One-to-many left equi-join of staged orders to staged payments on ``order_id``.

    Both sides grow with the data, so no broadcast is forced; adaptive
    execution may still pick one at run time when a side proves small, and
    splits skewed join partitions. Order ids are uniform hex keys, so the
    shuffle on ``order_id`` is balanced.
    """
    pay = payments.select("order_id", "payment_amount", "payment_type")
    return orders.join(pay, on="order_id", how="left")


def mart_order_fulfillment(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """The central fact table: order x payment rows with delivery status and days late."""
    return with_delivery(join_order_payments(stg_orders, stg_payments))


def with_delivery(joined: DataFrame) -> DataFrame:
    """Fulfillment columns of joined order and payment rows, delivery status and days late included."""
    return joined.select(
        *STG_ORDERS_COLUMNS,
        "payment_amount",
        "payment_type",
        delivery_status("delivered_date", "estimated_date").alias("delivery_status"),
        days_late("delivered_date", "estimated_date").alias("days_late"),
    )


def late_rows(fulfillment: DataFrame, critical: int = 7, moderate: int = 3, minor: int = 1) -> DataFrame:
    """Late fulfillment rows with their delay category, in no particular order.

    Aggregates over the delays mart use this form so that no global sort runs
    under an order-insensitive aggregate.
    """
    return fulfillment.filter(F.col("delivery_status") == LATE).select(
        "order_id",
        "customer_id",
        "order_date",
        "delivered_date",
        "estimated_date",
        "days_late",
        "delivery_status",
        delay_category("days_late", critical, moderate, minor).alias("delay_category"),
    )


def sort_delays(delays: DataFrame) -> DataFrame:
    """Longest delay first, then by order id."""
    return delays.orderBy(F.desc("days_late"), F.asc("order_id"))


def mart_shipment_delays(
    fulfillment: DataFrame, critical: int = 7, moderate: int = 3, minor: int = 1
) -> DataFrame:
    """Late fulfillment rows with a delay category, longest delay first.

    An order with several payments or repeated rows appears several times, as
    identical rows.
    """
    return sort_delays(late_rows(fulfillment, critical, moderate, minor))


def fraud_signals(transactions: DataFrame, keys: list[str], amount: str = "transaction_amount",
                  flag: str = "is_fraud") -> DataFrame:
    """Transaction count, fraud count, exact fraud rate and mean amount per key.

    A NULL key value forms its own group. The amount is summed as an exact
    decimal, so the result does not depend on partitioning, and the
    aggregation is a partial + final hash aggregate, so a hot card or product
    never concentrates raw rows in one task.
    """
    agg = transactions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_transactions"),
        F.count_if(F.col(flag)).alias("fraud_count"),
        F.sum(amount_as_decimal(amount)).alias("_amount_sum"),
        F.count(F.col(amount)).alias("_amount_n"),
    )
    return agg.select(
        *keys,
        "total_transactions",
        "fraud_count",
        exact_rate_pct("fraud_count", "total_transactions").alias("fraud_rate_pct"),
        exact_mean("_amount_sum", "_amount_n").alias("avg_transaction_amount"),
    )


def sort_fraud_signals(signals: DataFrame, keys: tuple[str, ...] = ("product_code", "card_type")) -> DataFrame:
    """Highest fraud rate first, then by the group keys."""
    return signals.orderBy(F.desc("fraud_rate_pct"), *[F.asc(k) for k in keys])


def mart_fraud_signals(stg_fraud: DataFrame) -> DataFrame:
    """Fraud signals per product code and card network, riskiest first."""
    return sort_fraud_signals(fraud_signals(stg_fraud, ["product_code", "card_type"]))
