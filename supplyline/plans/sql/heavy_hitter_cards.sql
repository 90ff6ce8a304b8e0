SELECT card1, CAST(count(*) AS BIGINT) AS est_count
FROM card_transactions WHERE "TransactionID" IS NOT NULL AND card1 IS NOT NULL
GROUP BY card1 ORDER BY est_count DESC, card1 LIMIT 20
