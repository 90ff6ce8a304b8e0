, numbered AS (SELECT *, row_number() OVER () AS position FROM supply_orders WHERE order_id IS NOT NULL), latest AS (
    SELECT order_id, CAST(order_purchase_timestamp AS TIMESTAMP) AS bought, CAST(order_approved_at AS TIMESTAMP) AS approved,
           CAST(order_delivered_carrier_date AS TIMESTAMP) AS handed, CAST(order_delivered_customer_date AS TIMESTAMP) AS delivered,
           CAST(order_estimated_delivery_date AS TIMESTAMP) AS promised
    FROM numbered QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY position DESC) = 1
), sold AS (
    SELECT DISTINCT seller_id, order_id, CAST(bought AS DATE) AS day, delivered > promised AS late
    FROM order_items JOIN latest USING (order_id) WHERE delivered IS NOT NULL AND promised IS NOT NULL
), totals AS (SELECT seller_id, count(*) AS n_all, count_if(late) AS k_all FROM sold GROUP BY seller_id), splits AS (
    SELECT d.seller_id, d.day, n_all, k_all, count(*) AS n, count_if(s.late) AS k, abs(count_if(s.late) * n_all - k_all * count(*)) AS difference
    FROM (SELECT DISTINCT seller_id, day FROM sold) d JOIN sold s ON s.seller_id = d.seller_id AND s.day < d.day JOIN totals t ON t.seller_id = d.seller_id
    GROUP BY d.seller_id, d.day, n_all, k_all QUALIFY row_number() OVER (PARTITION BY d.seller_id ORDER BY difference DESC, d.day) = 1
), judged AS (
    SELECT *, CASE WHEN k_all IN (0, n_all) THEN 0 ELSE difference / sqrt(CAST(n_all AS DOUBLE) * k_all * (n_all - k_all)) END AS strength FROM splits
)
SELECT seller_id, day, k / n, (k_all - k) / (n_all - n), strength, strength > 1.63 FROM judged
