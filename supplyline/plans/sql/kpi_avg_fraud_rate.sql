SELECT CAST(printf('%.1f', avg(CAST(fraud_rate_pct AS DOUBLE))) AS DOUBLE) AS avg_fraud_rate FROM mart_fraud_signals
