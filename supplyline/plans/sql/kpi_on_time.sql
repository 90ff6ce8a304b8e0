, c AS (SELECT count_if(delivery_status = 'on_time') AS k, count(*) AS n FROM mart_order_fulfillment),
r AS (SELECT k, CASE WHEN n > 0 THEN CAST(printf('%.1f', k / n * 100) AS DOUBLE) ELSE 0.0 END AS rate FROM c)
SELECT CAST(k AS BIGINT) AS on_time_orders, rate AS on_time_rate,
       CAST(printf('%.1f', rate - 80) AS DOUBLE) AS vs_target
FROM r
