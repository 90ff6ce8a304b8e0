, c AS (SELECT count_if(delivery_status = 'late') AS k, count(*) AS n FROM mart_order_fulfillment)
SELECT CAST(k AS BIGINT) AS late_orders,
       CASE WHEN n > 0 THEN CAST(printf('%.1f', k / n * 100) AS DOUBLE) ELSE 0.0 END AS late_pct
FROM c
