SELECT order_id, CAST(count(*) AS BIGINT) AS payment_count, sum(payment_amount) AS total_paid,
       max(payment_installments) AS max_installments
FROM stg_payments GROUP BY order_id
