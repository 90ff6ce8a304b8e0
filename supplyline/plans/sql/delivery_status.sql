SELECT order_id, CASE WHEN delivered_date <= estimated_date THEN 'on_time'
                      WHEN delivered_date > estimated_date THEN 'late' ELSE 'not_delivered' END AS delivery_status
FROM stg_orders
