, leads AS (
    SELECT strftime(order_date, '%Y-%m') AS month,
           date_diff('second', order_date, delivered_date) / 86400.0 AS lead_days
    FROM stg_orders WHERE order_date IS NOT NULL AND delivered_date IS NOT NULL
)
SELECT month, CAST(count(*) AS BIGINT) AS delivered_rows, avg(lead_days) AS mean_lead_days,
       median(lead_days) AS median_lead_days, max(lead_days) AS max_lead_days
FROM leads GROUP BY month
