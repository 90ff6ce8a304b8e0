, g AS (
    SELECT lower(regexp_replace(email_domain, '^\s+|\s+$', '', 'g')) AS domain, count(*) AS n,
           count_if(is_fraud) AS k,
           CAST(sum(CAST(transaction_amount AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS s,
           count(transaction_amount) AS m
    FROM stg_fraud GROUP BY 1
)
SELECT domain, CAST(n AS BIGINT) AS total_transactions, CAST(k AS BIGINT) AS fraud_count,
       CAST(((20000 * k + n) // (2 * n)) / 100.0 AS DECIMAL(5, 2)) AS fraud_rate_pct,
       CAST(CASE WHEN m > 0 THEN ((2 * s + 10000 * m) // (20000 * m)) / 100.0 END AS DECIMAL(18, 2))
           AS avg_transaction_amount
FROM g
