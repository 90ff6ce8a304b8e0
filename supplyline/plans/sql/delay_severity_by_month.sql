SELECT strftime(order_date, '%Y-%m') AS month, delay_category, CAST(count(*) AS BIGINT) AS row_count,
       avg(days_late) AS avg_days_late
FROM mart_shipment_delays GROUP BY 1, 2
