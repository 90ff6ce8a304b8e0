SELECT card_type AS value, CAST(count(*) AS BIGINT) AS n_records
FROM stg_fraud WHERE card_type IS NOT NULL AND card_type NOT IN ('visa', 'mastercard')
GROUP BY 1
