SELECT delay_category, CAST(count(order_id) AS BIGINT) AS row_count, avg(days_late) AS avg_days_late
FROM mart_shipment_delays
GROUP BY 1
ORDER BY 1
