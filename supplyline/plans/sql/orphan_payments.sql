SELECT * FROM stg_payments p
WHERE NOT EXISTS (SELECT 1 FROM stg_orders o WHERE o.order_id = p.order_id)
