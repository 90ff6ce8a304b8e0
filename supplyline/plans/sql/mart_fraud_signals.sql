SELECT * FROM mart_fraud_signals ORDER BY fraud_rate_pct DESC, product_code, card_type
