SELECT product_code, card_type, fraud_count FROM mart_fraud_signals
