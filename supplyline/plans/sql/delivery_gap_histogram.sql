SELECT CAST(CAST(delivered_date AS DATE) - CAST(estimated_date AS DATE) AS INTEGER) AS gap_days,
       CAST(count(*) AS BIGINT) AS row_count
FROM stg_orders WHERE delivered_date IS NOT NULL AND estimated_date IS NOT NULL
GROUP BY 1
