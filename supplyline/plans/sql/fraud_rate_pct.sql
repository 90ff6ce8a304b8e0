SELECT product_code, card_type, fraud_rate_pct FROM mart_fraud_signals
