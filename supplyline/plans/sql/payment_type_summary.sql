SELECT payment_type, CAST(count(*) AS BIGINT) AS payment_rows, CAST(count(DISTINCT order_id) AS BIGINT) AS orders,
       sum(payment_amount) AS total_amount, avg(payment_installments) AS avg_installments
FROM stg_payments GROUP BY payment_type
