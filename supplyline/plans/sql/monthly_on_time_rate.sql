SELECT strftime(order_date, '%Y-%m') AS month,
       CAST(printf('%.1f', count_if(delivery_status = 'on_time') / count(*) * 100) AS DOUBLE) AS on_time_rate,
       80.0::DOUBLE AS target
FROM mart_order_fulfillment
GROUP BY 1
ORDER BY 1
