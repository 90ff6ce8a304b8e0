SELECT card_type, avg(CAST(fraud_rate_pct AS DOUBLE)) AS fraud_rate, CAST(sum(total_transactions) AS BIGINT) AS total
FROM mart_fraud_signals
WHERE card_type IS NOT NULL
GROUP BY 1
ORDER BY fraud_rate DESC, card_type
