SELECT o.*, p.payment_amount, p.payment_type
FROM stg_orders o LEFT JOIN stg_payments p ON o.order_id = p.order_id
