SELECT order_id AS value, CAST(count(*) AS BIGINT) AS n_records
FROM stg_payments WHERE order_id IS NOT NULL
GROUP BY 1 HAVING count(*) > 1
