SELECT * FROM stg_fraud
