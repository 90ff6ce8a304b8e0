SELECT count(*) = 0 AS is_empty FROM mart_order_fulfillment
WHERE CAST(order_date AS DATE) BETWEEN DATE '2019-01-01' AND DATE '2019-12-31'
