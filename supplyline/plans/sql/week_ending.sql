SELECT order_id, CAST(CAST(order_date AS DATE) + CAST((7 - isodow(order_date)) % 7 AS INTEGER) AS DATE) AS week_ending
FROM stg_orders
