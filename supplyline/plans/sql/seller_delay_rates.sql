, order_late AS (
    SELECT order_id, max(CASE WHEN delivered_date > estimated_date THEN 1 ELSE 0 END) AS late
    FROM stg_orders GROUP BY order_id
), pairs AS (SELECT DISTINCT seller_id, order_id FROM order_items)
SELECT seller_id, CAST(count(*) AS BIGINT) AS orders, CAST(sum(late) AS BIGINT) AS late_orders,
       sum(late) / count(*) * 100 AS late_pct
FROM pairs JOIN order_late USING (order_id)
GROUP BY seller_id
