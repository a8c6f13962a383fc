-- Orders of 2024-04-01 to 2024-09-30 from 1,000 on, of known customers with at least three of them, from the loaded exports.
WITH loaded AS (
    SELECT o.order_id, o.total_amount, o.order_date, o.customer_id, c.customer_name
    FROM @ingest_order_file o JOIN @ingest_customer_file c ON o.customer_id = c.customer_id
    WHERE o.order_date BETWEEN DATE '2024-04-01' AND DATE '2024-09-30' AND o.total_amount >= 1000
)
SELECT * FROM loaded QUALIFY count(*) OVER (PARTITION BY customer_id) >= 3
