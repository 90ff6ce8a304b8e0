, lines AS (
    SELECT order_id, order_item_id, any_value(seller_id) AS seller_id, any_value(price) AS price,
           any_value(freight_value) AS freight_value
    FROM order_items GROUP BY 1, 2
)
SELECT order_id, CAST(count(*) AS BIGINT) AS item_count, CAST(count(DISTINCT seller_id) AS BIGINT) AS seller_count,
       sum(price) AS total_price, sum(freight_value) AS total_freight
FROM lines GROUP BY order_id
