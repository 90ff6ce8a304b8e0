SELECT * FROM supply_orders
