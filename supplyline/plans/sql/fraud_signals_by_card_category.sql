, g AS (
    SELECT "ProductCD" AS product_code, card6 AS card_category, count(*) AS n,
           count_if(coalesce("isFraud" = 1, false)) AS k,
           CAST(sum(CAST("TransactionAmt" AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS s,
           count("TransactionAmt") AS m
    FROM card_transactions WHERE "TransactionID" IS NOT NULL GROUP BY 1, 2
)
SELECT product_code, card_category, CAST(n AS BIGINT) AS total_transactions, CAST(k AS BIGINT) AS fraud_count,
       CAST(((20000 * k + n) // (2 * n)) / 100.0 AS DECIMAL(5, 2)) AS fraud_rate_pct,
       CAST(CASE WHEN m > 0 THEN ((2 * s + 10000 * m) // (20000 * m)) / 100.0 END AS DECIMAL(18, 2))
           AS avg_transaction_amount
FROM g
