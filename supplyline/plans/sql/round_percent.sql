SELECT payment_type,
       CAST(printf('%.1f', count(*) / (SELECT count(*) FROM stg_payments) * 100) AS DOUBLE) AS share_pct
FROM stg_payments GROUP BY payment_type
