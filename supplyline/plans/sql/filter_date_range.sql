SELECT * FROM mart_order_fulfillment
WHERE CAST(order_date AS DATE) BETWEEN DATE '2023-03-01' AND DATE '2023-05-31'
