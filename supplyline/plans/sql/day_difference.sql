SELECT order_id, CAST(CAST(delivered_date AS DATE) - CAST(order_date AS DATE) AS INTEGER) AS days
FROM stg_orders WHERE delivered_date IS NOT NULL
