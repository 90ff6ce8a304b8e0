, f AS (
    SELECT count(*) AS total_orders, count_if(delivery_status = 'on_time') AS on_time_orders,
           count_if(delivery_status = 'late') AS late_orders
    FROM mart_order_fulfillment
), r AS (
    SELECT *, CAST(printf('%.1f', on_time_orders / total_orders * 100) AS DOUBLE) AS on_time_rate FROM f
    WHERE total_orders > 0
)
SELECT CAST(total_orders AS BIGINT) AS total_orders, CAST(on_time_orders AS BIGINT) AS on_time_orders,
       on_time_rate, CAST(printf('%.1f', on_time_rate - 80) AS DOUBLE) AS vs_target,
       CAST(late_orders AS BIGINT) AS late_orders,
       CAST(printf('%.1f', late_orders / total_orders * 100) AS DOUBLE) AS late_pct,
       (SELECT CAST(count_if(delay_category = 'critical') AS BIGINT) FROM mart_shipment_delays) AS critical_delays,
       (SELECT CAST(printf('%.1f', avg(CAST(fraud_rate_pct AS DOUBLE))) AS DOUBLE) FROM mart_fraud_signals) AS avg_fraud_rate
FROM r
