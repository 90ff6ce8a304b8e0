"""Staging models: rename, type and key-filter the raw exports.

Each model is a lazy DataFrame -> DataFrame function. Filters on the key sit
on bare raw columns, so Catalyst pushes them into the Parquet scan, and the
explicit select lists prune every column the model does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import (
    fraud_flag,
    parse_amount,
    parse_timestamp,
    try_parse_timestamp,
)
from ..sources.tables import SOURCE_FILE, SOURCE_ROW, position_struct

# Order statuses accepted by the staging rules.
ORDER_STATUSES = (
    "delivered",
    "shipped",
    "canceled",
    "unavailable",
    "invoiced",
    "processing",
    "created",
    "approved",
)

# Payment types accepted by the staging rules.
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")

# Raw order time columns and their staged names.
ORDER_TIME_COLUMNS = {
    "order_purchase_timestamp": "order_date",
    "order_delivered_customer_date": "delivered_date",
    "order_estimated_delivery_date": "estimated_date",
}

STG_ORDERS_COLUMNS = ["order_id", "customer_id", "order_status", "order_date", "delivered_date", "estimated_date"]


def drop_null_keys(df: DataFrame, key: str) -> DataFrame:
    """Remove rows whose key is NULL."""
    return df.filter(F.col(key).isNotNull())


def typed_order_columns(parse=parse_timestamp) -> list:
    """The six staged order columns from raw ones, times parsed with ``parse``."""
    return [F.col("order_id"), F.col("customer_id"), F.col("order_status")] + [
        parse(F.col(raw)).alias(name) for raw, name in ORDER_TIME_COLUMNS.items()
    ]


def stg_orders(raw_orders: DataFrame) -> DataFrame:
    """One row per raw order row with an order id; no deduplication.

    Repeated rows and re-exported versions of an order all stay, as the
    fulfillment mart multiplies them. A malformed time fails the job.
    """
    return drop_null_keys(raw_orders, "order_id").select(*typed_order_columns())


def stg_payments(raw_payments: DataFrame) -> DataFrame:
    """One row per raw payment with an order id; the value becomes a 64-bit float."""
    return drop_null_keys(raw_payments, "order_id").select(
        "order_id",
        "payment_type",
        "payment_installments",
        parse_amount("payment_value").alias("payment_amount"),
    )


def stg_fraud(raw_fraud: DataFrame) -> DataFrame:
    """One row per card transaction with an id, with a never-NULL fraud flag."""
    return drop_null_keys(raw_fraud, "TransactionID").select(
        F.col("TransactionID").alias("transaction_id"),
        F.col("TransactionAmt").alias("transaction_amount"),
        F.col("ProductCD").alias("product_code"),
        F.col("card4").alias("card_type"),
        F.col("P_emaildomain").alias("email_domain"),
        fraud_flag("isFraud").alias("is_fraud"),
    )


def latest_order_versions(raw_orders: DataFrame) -> DataFrame:
    """The last exported record of every order id, typed as in ``stg_orders``.

    ``raw_orders`` must carry the stored position (see
    ``sources.tables.with_stored_position``). One ``max_by`` per order id
    runs as an aggregate with a map-side partial step (sort-based, since the
    kept record is a struct), so each task forwards at most one record per
    order id and no window over all versions is needed.
    """
    keyed = drop_null_keys(raw_orders, "order_id")
    record = F.struct(*[F.col(c) for c in _RAW_ORDER_COLUMNS if c != "order_id"])
    last = keyed.groupBy("order_id").agg(F.max_by(record, position_struct()).alias("r"))
    flat = last.select("order_id", "r.*")
    return flat.select(*typed_order_columns())


_RAW_ORDER_COLUMNS = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]


def order_rejection_reason(status_values=ORDER_STATUSES):
    """The first staging rule a raw order row breaks, or NULL when it passes.

    Checks run in order: missing order id, missing customer id, a status
    outside the accepted list (exact text), then any order time that is not a
    valid timestamp.
    """
    bad_time = None
    for raw in ORDER_TIME_COLUMNS:
        cond = F.col(raw).isNotNull() & try_parse_timestamp(raw).isNull()
        bad_time = cond if bad_time is None else (bad_time | cond)
    return (
        F.when(F.col("order_id").isNull(), F.lit("null_order_id"))
        .when(F.col("customer_id").isNull(), F.lit("null_customer_id"))
        .when(~F.coalesce(F.col("order_status").isin(*status_values), F.lit(False)), F.lit("bad_status"))
        .when(bad_time, F.lit("bad_timestamp"))
    )


def split_valid_orders(raw_orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Partition raw orders into (clean staged rows, rejected raw rows with reason).

    Nothing raises on a bad row: times of clean rows are known to parse, and
    rejected rows keep their eight raw columns unchanged plus ``reason``.
    """
    raw_cols = [c for c in raw_orders.columns if c not in (SOURCE_FILE, SOURCE_ROW)]
    tagged = raw_orders.withColumn("reason", order_rejection_reason())
    clean = tagged.filter(F.col("reason").isNull()).select(*typed_order_columns(try_parse_timestamp))
    rejected = tagged.filter(F.col("reason").isNotNull()).select(*raw_cols, "reason")
    return clean, rejected
