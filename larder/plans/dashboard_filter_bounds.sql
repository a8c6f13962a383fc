-- Date defaults, amount limit in 2023 and largest order count at amount >= 1000.
WITH j AS (
    SELECT o.* FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
), d AS (
    SELECT * FROM j WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31'
), n AS (
    SELECT customer_id, count(*) AS n FROM d WHERE total_amount >= 1000 GROUP BY customer_id
)
SELECT (SELECT min(order_date) FROM j) AS min_date,
       (SELECT max(order_date) FROM j) AS max_date,
       (SELECT coalesce(CAST(trunc(max(total_amount)) AS BIGINT), 0) FROM d) AS max_amount,
       (SELECT coalesce(max(n), 0) FROM n)::BIGINT AS max_orders
