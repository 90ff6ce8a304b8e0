, o AS (
    SELECT customer_id, order_id, min(order_date) AS order_date
    FROM stg_orders WHERE customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT customer_id, order_id, order_date,
       CAST(row_number() OVER w AS INTEGER) AS order_seq,
       date_diff('second', lag(order_date) OVER w, order_date) / 86400.0 AS days_since_prev
FROM o
WINDOW w AS (PARTITION BY customer_id ORDER BY order_date, order_id)
