, g AS (
    SELECT CAST(floor("TransactionDT" / 604800) AS BIGINT) AS week, "ProductCD" AS product_code, count(*) AS n,
           count_if(coalesce("isFraud" = 1, false)) AS k
    FROM card_transactions WHERE "TransactionID" IS NOT NULL GROUP BY 1, 2
)
SELECT week, product_code, CAST(n AS BIGINT) AS total_transactions, CAST(k AS BIGINT) AS fraud_count,
       CAST(((20000 * k + n) // (2 * n)) / 100.0 AS DECIMAL(5, 2)) AS fraud_rate_pct
FROM g
