SELECT product_code, card_type, avg_transaction_amount FROM mart_fraud_signals
