, cards AS (
    SELECT card_type, avg(CAST(fraud_rate_pct AS DOUBLE)) AS fraud_rate
    FROM mart_fraud_signals WHERE card_type IS NOT NULL
    GROUP BY 1 ORDER BY fraud_rate DESC, card_type LIMIT 1
), bounds AS (
    SELECT date_trunc('month', max(order_date)) AS last_month FROM mart_order_fulfillment
), volumes AS (
    SELECT count_if(order_date >= last_month - INTERVAL 11 MONTH) AS recent,
           count_if(order_date >= last_month - INTERVAL 23 MONTH AND order_date < last_month - INTERVAL 11 MONTH) AS prior
    FROM mart_order_fulfillment, bounds
), months AS (
    SELECT strftime(order_date, '%Y-%m') AS month,
           CAST(printf('%.1f', count_if(delivery_status = 'on_time') / count(*) * 100) AS DOUBLE) AS on_time_rate
    FROM mart_order_fulfillment GROUP BY 1
)
SELECT (SELECT count(*) FROM mart_shipment_delays WHERE delay_category = 'critical') AS critical_delays,
       (SELECT card_type FROM cards) AS top_card_type,
       (SELECT fraud_rate FROM cards) / nullif((SELECT avg(CAST(fraud_rate_pct AS DOUBLE)) FROM mart_fraud_signals), 0)
           AS top_card_ratio,
       (SELECT (recent / nullif(prior, 0) - 1) * 100 FROM volumes) AS order_growth_pct,
       (SELECT min(month) FROM months
        WHERE month > coalesce((SELECT max(month) FROM months WHERE on_time_rate >= 80), '')) AS below_target_since
