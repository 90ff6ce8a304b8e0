, d AS (
    SELECT order_id, CAST(CASE WHEN delivered_date > estimated_date
                               THEN CAST(delivered_date AS DATE) - CAST(estimated_date AS DATE) ELSE 0 END AS INTEGER) AS days_late
    FROM stg_orders
)
SELECT order_id, days_late,
       CASE WHEN days_late >= 7 THEN 'critical' WHEN days_late >= 3 THEN 'moderate'
            WHEN days_late >= 1 THEN 'minor' ELSE 'none' END AS delay_category
FROM d
