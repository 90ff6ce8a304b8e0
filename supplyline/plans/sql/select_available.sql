SELECT order_id, days_late, payment_type, delivery_status FROM mart_order_fulfillment
