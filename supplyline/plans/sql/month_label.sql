SELECT order_id, strftime(order_date, '%Y-%m') AS month FROM stg_orders
