SELECT order_id, CAST(order_date AS DATE) AS order_day FROM stg_orders
