SELECT order_id, CAST(count(*) AS BIGINT) AS order_rows
FROM stg_orders o
WHERE NOT EXISTS (SELECT 1 FROM stg_payments p WHERE p.order_id = o.order_id)
GROUP BY order_id
