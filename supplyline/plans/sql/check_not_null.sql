SELECT * FROM supply_orders WHERE order_id IS NULL
