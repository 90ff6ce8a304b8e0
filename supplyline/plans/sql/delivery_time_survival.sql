, numbered AS (SELECT *, row_number() OVER () AS position FROM supply_orders WHERE order_id IS NOT NULL), latest AS (
    SELECT order_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS bought, CAST(order_approved_at AS TIMESTAMP) AS approved,
           CAST(order_delivered_carrier_date AS TIMESTAMP) AS handed, CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered,
           CAST(order_estimated_delivery_date AS TIMESTAMP) AS promised
    FROM numbered QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY position DESC) = 1
), spans AS (
    SELECT CAST(coalesce(delivered, (SELECT max(greatest(bought, delivered)) FROM latest)) AS DATE) - CAST(bought AS DATE) AS days,
           delivered IS NOT NULL AS done
    FROM latest WHERE bought IS NOT NULL
), steps AS (
    SELECT d.days, (SELECT count(*) FROM spans s WHERE s.days >= d.days) AS at_risk, count(*) AS delivered FROM spans d WHERE done GROUP BY d.days
)
SELECT CAST(days AS INTEGER), at_risk, delivered, product(1 - delivered / at_risk) OVER (ORDER BY days) FROM steps
