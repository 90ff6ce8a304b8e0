SELECT payment_type, CAST(count(*) AS BIGINT) AS row_count,
       CAST(count_if(delivery_status = 'late') AS BIGINT) AS late_rows,
       CAST(printf('%.1f', count_if(delivery_status = 'late') / count(*) * 100) AS DOUBLE) AS late_pct
FROM mart_order_fulfillment GROUP BY payment_type
