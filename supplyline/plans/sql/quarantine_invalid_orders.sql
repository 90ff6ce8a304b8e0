, tagged AS (
    SELECT *,
           CASE WHEN order_id IS NULL THEN 'null_order_id'
                WHEN customer_id IS NULL THEN 'null_customer_id'
                WHEN order_status IS NULL OR order_status NOT IN ('delivered', 'shipped', 'canceled', 'unavailable',
                     'invoiced', 'processing', 'created', 'approved') THEN 'bad_status'
                WHEN (order_purchase_timestamp IS NOT NULL AND TRY_CAST(order_purchase_timestamp AS TIMESTAMP) IS NULL)
                  OR (order_delivered_customer_date IS NOT NULL
                      AND TRY_CAST(order_delivered_customer_date AS TIMESTAMP) IS NULL)
                  OR (order_estimated_delivery_date IS NOT NULL
                      AND TRY_CAST(order_estimated_delivery_date AS TIMESTAMP) IS NULL) THEN 'bad_timestamp'
           END AS reason
    FROM supply_orders
)
SELECT * FROM tagged WHERE reason IS NOT NULL
