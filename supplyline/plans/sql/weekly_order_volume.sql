SELECT CAST(CAST(order_date AS DATE) + CAST((7 - isodow(order_date)) % 7 AS INTEGER) AS DATE) AS week_ending,
       delivery_status, CAST(count(*) AS BIGINT) AS row_count
FROM mart_order_fulfillment
GROUP BY 1, 2
ORDER BY 1, 2
