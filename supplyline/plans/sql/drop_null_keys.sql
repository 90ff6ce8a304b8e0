SELECT * FROM order_payments WHERE order_id IS NOT NULL
