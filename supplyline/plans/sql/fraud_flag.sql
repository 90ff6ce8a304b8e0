SELECT "TransactionID", coalesce("isFraud" = 1, false) AS is_fraud FROM card_transactions
