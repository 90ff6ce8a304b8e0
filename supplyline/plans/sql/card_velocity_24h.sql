, tx AS (
    SELECT "TransactionID" AS transaction_id, card1, "TransactionDT" AS transaction_dt, "TransactionAmt" AS amount
    FROM card_transactions WHERE "TransactionID" IS NOT NULL
)
SELECT transaction_id, card1, transaction_dt,
       CAST(count(*) OVER w AS BIGINT) AS txn_count_24h, sum(amount) OVER w AS amount_sum_24h
FROM tx
WINDOW w AS (PARTITION BY card1 ORDER BY transaction_dt RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW)
