SELECT payment_type,
       CAST(CASE WHEN count(payment_amount) > 0 THEN
           ((2 * CAST(sum(CAST(payment_amount AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) + 10000 * count(payment_amount))
            // (20000 * count(payment_amount))) / 100.0 END AS DECIMAL(18, 2)) AS avg_payment
FROM stg_payments GROUP BY payment_type
