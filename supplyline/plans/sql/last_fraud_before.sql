, transactions AS (SELECT "TransactionID" AS id, card1, "TransactionDT" AS t, "isFraud" AS fraud FROM card_transactions WHERE "TransactionID" IS NOT NULL),
frauds AS (SELECT card1, t, max(id) AS id FROM transactions WHERE fraud = 1 GROUP BY card1, t)
SELECT x.id, x.card1, x.t, f.id, f.t, x.t - f.t FROM transactions x ASOF LEFT JOIN frauds f ON x.card1 = f.card1 AND x.t > f.t
