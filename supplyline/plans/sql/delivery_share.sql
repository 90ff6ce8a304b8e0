, b AS (SELECT delivery_status, count(*) AS row_count FROM mart_order_fulfillment GROUP BY 1)
SELECT delivery_status, CAST(row_count AS BIGINT) AS row_count,
       row_count / sum(row_count) OVER () * 100 AS share_pct
FROM b
