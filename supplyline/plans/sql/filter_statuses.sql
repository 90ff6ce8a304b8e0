SELECT * FROM mart_order_fulfillment WHERE delivery_status IN ('late', 'not_delivered')
