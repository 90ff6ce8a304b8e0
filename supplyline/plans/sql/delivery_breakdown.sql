SELECT delivery_status, CAST(count(*) AS BIGINT) AS row_count
FROM mart_order_fulfillment
GROUP BY 1
ORDER BY row_count DESC, delivery_status
