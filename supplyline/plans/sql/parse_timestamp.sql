SELECT order_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS order_date FROM supply_orders
