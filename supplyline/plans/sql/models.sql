-- Staging models and marts as DuckDB common table expressions over the raw
-- tables (supply_orders, order_payments, card_transactions). Each query file
-- in this folder is appended to this block.
WITH stg_orders AS (
    SELECT order_id, customer_id, order_status,
           CAST(order_purchase_timestamp AS TIMESTAMP) AS order_date,
           CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered_date,
           CAST(order_estimated_delivery_date AS TIMESTAMP) AS estimated_date
    FROM supply_orders
    WHERE order_id IS NOT NULL
),
stg_payments AS (
    SELECT order_id, payment_type, payment_installments, CAST(payment_value AS DOUBLE) AS payment_amount
    FROM order_payments
    WHERE order_id IS NOT NULL
),
stg_fraud AS (
    SELECT "TransactionID" AS transaction_id, "TransactionAmt" AS transaction_amount,
           "ProductCD" AS product_code, card4 AS card_type, "P_emaildomain" AS email_domain,
           coalesce("isFraud" = 1, false) AS is_fraud
    FROM card_transactions
    WHERE "TransactionID" IS NOT NULL
),
mart_order_fulfillment AS (
    SELECT o.order_id, o.customer_id, o.order_status, o.order_date, o.delivered_date, o.estimated_date,
           p.payment_amount, p.payment_type,
           CASE WHEN o.delivered_date <= o.estimated_date THEN 'on_time'
                WHEN o.delivered_date > o.estimated_date THEN 'late'
                ELSE 'not_delivered' END AS delivery_status,
           CAST(CASE WHEN o.delivered_date > o.estimated_date
                     THEN CAST(o.delivered_date AS DATE) - CAST(o.estimated_date AS DATE)
                     ELSE 0 END AS INTEGER) AS days_late
    FROM stg_orders o LEFT JOIN stg_payments p ON o.order_id = p.order_id
),
mart_shipment_delays AS (
    SELECT order_id, customer_id, order_date, delivered_date, estimated_date, days_late, delivery_status,
           CASE WHEN days_late >= 7 THEN 'critical' WHEN days_late >= 3 THEN 'moderate'
                WHEN days_late >= 1 THEN 'minor' ELSE 'none' END AS delay_category
    FROM mart_order_fulfillment
    WHERE delivery_status = 'late'
),
fraud_groups AS (
    SELECT product_code, card_type, count(*) AS n, count_if(is_fraud) AS k,
           CAST(sum(CAST(transaction_amount AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS s,
           count(transaction_amount) AS m
    FROM stg_fraud
    GROUP BY product_code, card_type
),
mart_fraud_signals AS (
    SELECT product_code, card_type, CAST(n AS BIGINT) AS total_transactions, CAST(k AS BIGINT) AS fraud_count,
           CAST(((20000 * k + n) // (2 * n)) / 100.0 AS DECIMAL(5, 2)) AS fraud_rate_pct,
           CAST(CASE WHEN m > 0 THEN ((2 * s + 10000 * m) // (20000 * m)) / 100.0 END AS DECIMAL(18, 2))
               AS avg_transaction_amount
    FROM fraud_groups
)
