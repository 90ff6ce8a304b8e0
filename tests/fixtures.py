"""Small hand-made inputs covering the semantics the marts must keep.

All ids, names and amounts below are made up for the tests.
"""

import datetime as dt

RAW_ORDER_COLUMNS = [
    "order_id", "customer_id", "order_status", "order_purchase_timestamp", "order_approved_at",
    "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date",
]

# order_id, customer_id, status, purchased, delivered, estimated
ORDERS = [
    ("o01", "c1", "delivered", "2018-01-01 00:00:00", "2018-02-05 12:00:00", "2018-02-10 00:00:00"),
    ("o02", "c1", "delivered", "2018-01-07 23:59:59", "2018-02-10 00:00:00", "2018-02-10 00:00:00"),
    ("o03", "c2", "delivered", "2018-01-08 00:00:00", "2018-02-10 00:00:01", "2018-02-10 00:00:00"),
    ("o04", "c2", "delivered", "2018-01-09 09:00:00", "2018-02-11 00:00:00", "2018-02-10 00:00:00"),
    ("o05", "c3", "delivered", "2018-01-10 09:00:00", "2018-02-12 23:59:59", "2018-02-10 00:00:00"),
    ("o06", "c3", "delivered", "2018-01-31 23:59:59", "2018-02-13 08:00:00", "2018-02-10 00:00:00"),
    ("o07", "c4", "canceled", "2018-02-01 00:00:00", "2018-02-16 08:00:00", "2018-02-10 00:00:00"),
    ("o08", "c4", "delivered", "2018-02-02 09:00:00", "2018-02-17 08:00:00", "2018-02-10 00:00:00"),
    ("o09", "c5", "shipped", "2018-02-03 09:00:00", None, "2018-02-10 00:00:00"),
    ("o10", "c5", "delivered", "2018-02-04 09:00:00", "2018-02-08 08:00:00", None),
    (None, "c6", "created", "2018-02-05 09:00:00", None, None),
]

EXPECTED_STATUS = {
    "o01": ("on_time", 0), "o02": ("on_time", 0), "o03": ("late", 0), "o04": ("late", 1), "o05": ("late", 2),
    "o06": ("late", 3), "o07": ("late", 6), "o08": ("late", 7), "o09": ("not_delivered", 0),
    "o10": ("not_delivered", 0),
}

PAYMENTS = [
    ("o01", 1, "credit_card", 1, 100.10),
    ("o01", 2, "voucher", 1, 20.00),
    ("o02", 1, "boleto", 1, 104997.88),
    ("o08", 1, "credit_card", 3, 50.00),
    ("o08", 2, "voucher", 1, 5.00),
    ("o08", 2, "voucher", 1, 5.00),
    ("o99", 1, "debit_card", 1, 9.00),
    (None, 1, "not_defined", 1, 0.00),
]

PAYMENT_SCHEMA = ("order_id string, payment_sequential bigint, payment_type string, "
                  "payment_installments bigint, payment_value double")

FRAUD_SCHEMA = ("TransactionID bigint, isFraud bigint, TransactionDT bigint, TransactionAmt double, "
                "ProductCD string, card4 string, P_emaildomain string")


def fraud_rows():
    rows = []
    tid = 1

    def add(product, card, label, amount):
        nonlocal tid
        rows.append((tid, label, 86400 + tid, amount, product, card, "mail.example"))
        tid += 1

    add("C", "visa", 1, 1.00)
    add("C", "visa", None, 1.01)
    for label, amount in [(1, 10.0), (0, 20.0), (0, 30.0), (2, None)]:
        add("W", "mastercard", label, amount)
    add("W", "visa", 1, 10.0)
    for _ in range(31):
        add("W", "visa", 0, 10.0)
    add("W", None, 0, None)
    rows.append((None, 1, 90000, 10.0, "W", "visa", "mail.example"))
    return rows


def raw_orders_df(spark):
    rows = [(o, c, s, p, None, None, d, e) for (o, c, s, p, d, e) in ORDERS]
    return spark.createDataFrame(rows, ", ".join(f"{c} string" for c in RAW_ORDER_COLUMNS))


def raw_payments_df(spark):
    return spark.createDataFrame(PAYMENTS, PAYMENT_SCHEMA)


def raw_fraud_df(spark):
    return spark.createDataFrame(fraud_rows(), FRAUD_SCHEMA)


def ts(text):
    return dt.datetime.fromisoformat(text)
