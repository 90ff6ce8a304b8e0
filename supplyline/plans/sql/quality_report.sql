, rules AS (
    SELECT 'stg_orders' AS model, 'order_id' AS column_name, 'not_null' AS rule,
           (SELECT count(*) FROM stg_orders WHERE order_id IS NULL) AS failures
    UNION ALL SELECT 'stg_orders', 'order_id', 'unique',
           (SELECT count(*) FROM (SELECT order_id FROM stg_orders WHERE order_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_orders', 'customer_id', 'not_null', (SELECT count(*) FROM stg_orders WHERE customer_id IS NULL)
    UNION ALL SELECT 'stg_orders', 'order_status', 'not_null', (SELECT count(*) FROM stg_orders WHERE order_status IS NULL)
    UNION ALL SELECT 'stg_orders', 'order_status', 'accepted_values',
           (SELECT count(DISTINCT order_status) FROM stg_orders WHERE order_status NOT IN
            ('delivered', 'shipped', 'canceled', 'unavailable', 'invoiced', 'processing', 'created', 'approved'))
    UNION ALL SELECT 'stg_payments', 'order_id', 'not_null', (SELECT count(*) FROM stg_payments WHERE order_id IS NULL)
    UNION ALL SELECT 'stg_payments', 'payment_amount', 'not_null',
           (SELECT count(*) FROM stg_payments WHERE payment_amount IS NULL)
    UNION ALL SELECT 'stg_payments', 'payment_type', 'not_null',
           (SELECT count(*) FROM stg_payments WHERE payment_type IS NULL)
    UNION ALL SELECT 'stg_payments', 'payment_type', 'accepted_values',
           (SELECT count(DISTINCT payment_type) FROM stg_payments WHERE payment_type NOT IN
            ('credit_card', 'boleto', 'voucher', 'debit_card', 'not_defined'))
    UNION ALL SELECT 'stg_fraud', 'transaction_id', 'not_null',
           (SELECT count(*) FROM stg_fraud WHERE transaction_id IS NULL)
    UNION ALL SELECT 'stg_fraud', 'transaction_id', 'unique',
           (SELECT count(*) FROM (SELECT transaction_id FROM stg_fraud WHERE transaction_id IS NOT NULL
                                  GROUP BY 1 HAVING count(*) > 1))
    UNION ALL SELECT 'stg_fraud', 'is_fraud', 'not_null', (SELECT count(*) FROM stg_fraud WHERE is_fraud IS NULL)
    UNION ALL SELECT 'mart_order_fulfillment', 'order_id', 'not_null',
           (SELECT count(*) FROM mart_order_fulfillment WHERE order_id IS NULL)
    UNION ALL SELECT 'mart_order_fulfillment', 'delivery_status', 'not_null',
           (SELECT count(*) FROM mart_order_fulfillment WHERE delivery_status IS NULL)
    UNION ALL SELECT 'mart_order_fulfillment', 'delivery_status', 'accepted_values',
           (SELECT count(DISTINCT delivery_status) FROM mart_order_fulfillment
            WHERE delivery_status NOT IN ('on_time', 'late', 'not_delivered'))
    UNION ALL SELECT 'mart_order_fulfillment', 'days_late', 'not_null',
           (SELECT count(*) FROM mart_order_fulfillment WHERE days_late IS NULL)
    UNION ALL SELECT 'mart_shipment_delays', 'order_id', 'not_null',
           (SELECT count(*) FROM mart_shipment_delays WHERE order_id IS NULL)
    UNION ALL SELECT 'mart_shipment_delays', 'delay_category', 'not_null',
           (SELECT count(*) FROM mart_shipment_delays WHERE delay_category IS NULL)
    UNION ALL SELECT 'mart_shipment_delays', 'delay_category', 'accepted_values',
           (SELECT count(DISTINCT delay_category) FROM mart_shipment_delays
            WHERE delay_category NOT IN ('critical', 'moderate', 'minor', 'none'))
    UNION ALL SELECT 'mart_fraud_signals', 'fraud_rate_pct', 'not_null',
           (SELECT count(*) FROM mart_fraud_signals WHERE fraud_rate_pct IS NULL)
)
SELECT model, column_name, rule, CAST(failures AS BIGINT) AS failures, failures = 0 AS passed FROM rules
