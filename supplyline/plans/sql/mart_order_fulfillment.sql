SELECT * FROM mart_order_fulfillment
