, d AS (
    SELECT CAST(order_date AS DATE) AS day, count(*) AS n, count_if(delivery_status = 'late') AS late
    FROM mart_order_fulfillment GROUP BY 1
)
SELECT a.day, CAST(sum(b.n) AS BIGINT) AS rows_7d, CAST(sum(b.late) AS BIGINT) AS late_7d,
       sum(b.late) / sum(b.n) * 100 AS late_share_pct
FROM d a JOIN d b ON b.day BETWEEN a.day - 6 AND a.day
GROUP BY a.day
