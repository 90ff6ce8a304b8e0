, per_order AS (
    SELECT customer_id, order_id, max(CASE WHEN delivered_date > estimated_date THEN 1 ELSE 0 END) AS late,
           min(order_date) AS first_date, max(order_date) AS last_date
    FROM stg_orders WHERE customer_id IS NOT NULL
    GROUP BY 1, 2
)
SELECT customer_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(late) AS BIGINT) AS late_orders,
       min(first_date) AS first_order_date, max(last_date) AS last_order_date
FROM per_order GROUP BY customer_id
