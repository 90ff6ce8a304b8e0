, lines AS (
    SELECT DISTINCT order_id, order_item_id, price, freight_value FROM order_items
), payments AS (
    SELECT DISTINCT order_id, payment_sequential, payment_value FROM order_payments
    WHERE order_id IS NOT NULL AND payment_value IS NOT NULL
), costs AS (
    SELECT order_id, sum(CAST(round(price, 2) AS DECIMAL(18, 2)) + CAST(round(freight_value, 2) AS DECIMAL(18, 2))) AS due
    FROM lines GROUP BY order_id
), receipts AS (
    SELECT order_id, sum(CAST(round(payment_value, 2) AS DECIMAL(18, 2))) AS paid FROM payments GROUP BY order_id
)
SELECT order_id, due, paid, coalesce(paid, 0) - coalesce(due, 0) AS difference
FROM costs FULL JOIN receipts USING (order_id)
