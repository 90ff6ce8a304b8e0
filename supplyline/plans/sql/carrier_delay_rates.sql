, flags AS (
    SELECT order_id, max(CASE WHEN delivered_date > estimated_date THEN 1 ELSE 0 END) AS late,
           max(CASE WHEN delivered_date > estimated_date
                     AND date_diff('day', CAST(estimated_date AS DATE), CAST(delivered_date AS DATE)) >= 7
                    THEN 1 ELSE 0 END) AS critical
    FROM stg_orders GROUP BY order_id
), parcels AS (
    SELECT DISTINCT lower(regexp_replace(carrier_name, '^\s+|\s+$', '', 'g')) AS carrier, order_id FROM order_shipments
)
SELECT carrier, count(*) AS orders, CAST(sum(late) AS BIGINT) AS late_orders,
       CAST(sum(critical) AS BIGINT) AS critical_orders, sum(late) / count(*) * 100 AS late_pct
FROM parcels JOIN flags USING (order_id)
GROUP BY carrier
