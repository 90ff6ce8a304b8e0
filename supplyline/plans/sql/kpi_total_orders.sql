SELECT CAST(count(*) AS BIGINT) AS total_orders FROM mart_order_fulfillment
