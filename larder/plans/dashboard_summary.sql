-- Headline numbers of the narrowed dashboard view.
WITH j AS (
    SELECT o.* FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
), f AS (
    SELECT * FROM j
    WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND total_amount >= 1000
), v AS (
    SELECT * FROM f
    WHERE customer_id IN (SELECT customer_id FROM f GROUP BY customer_id HAVING count(*) >= 5)
)
SELECT CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_revenue,
       count(DISTINCT customer_id)::BIGINT AS unique_customers,
       count(DISTINCT order_id)::BIGINT AS total_orders
FROM v
