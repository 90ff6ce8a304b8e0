SELECT order_id, CAST(payment_value AS DOUBLE) AS payment_amount FROM order_payments
