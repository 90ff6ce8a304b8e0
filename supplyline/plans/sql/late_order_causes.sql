, numbered AS (SELECT *, row_number() OVER () AS position FROM supply_orders WHERE order_id IS NOT NULL), latest AS (
    SELECT order_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS bought, CAST(order_approved_at AS TIMESTAMP) AS approved,
           CAST(order_delivered_carrier_date AS TIMESTAMP) AS handed, CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered,
           CAST(order_estimated_delivery_date AS TIMESTAMP) AS promised
    FROM numbered QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY position DESC) = 1
), stages AS (
    SELECT strftime(bought, '%Y-%m') AS month, delivered > promised AS late, epoch(approved) - epoch(bought) AS a, epoch(handed) - epoch(approved) AS h,
           epoch(delivered) - epoch(handed) AS t
    FROM latest WHERE bought + (approved - bought) + (handed - bought) + (delivered - bought) + (promised - bought) IS NOT NULL
), usual AS (
    SELECT coalesce(median(a), 0) AS ma, coalesce(median(h), 0) AS mh, coalesce(median(t), 0) AS mt FROM stages WHERE NOT late
), excess AS (SELECT month, a - ma AS a, h - mh AS h, t - mt AS t FROM stages, usual WHERE late)
SELECT month, CASE WHEN a >= h AND a >= t THEN 'approval' WHEN h >= t THEN 'handover' ELSE 'transit' END AS stage, count(*), avg(greatest(a, h, t)) / 86400
FROM excess GROUP BY ALL
