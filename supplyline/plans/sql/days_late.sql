SELECT order_id, CAST(CASE WHEN delivered_date > estimated_date
                           THEN CAST(delivered_date AS DATE) - CAST(estimated_date AS DATE) ELSE 0 END AS INTEGER) AS days_late
FROM stg_orders
