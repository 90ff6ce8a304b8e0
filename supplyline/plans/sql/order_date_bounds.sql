SELECT min(order_date) AS min_order_date, max(order_date) AS max_order_date FROM mart_order_fulfillment
