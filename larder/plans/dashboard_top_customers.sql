-- Ten highest-revenue customers of the narrowed dashboard view.
WITH j AS (
    SELECT o.* FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
), f AS (
    SELECT * FROM j
    WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND total_amount >= 1000
), v AS (
    SELECT * FROM f
    WHERE customer_id IN (SELECT customer_id FROM f GROUP BY customer_id HAVING count(*) >= 5)
), r AS (
    SELECT customer_id, CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS revenue
    FROM v GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, revenue
FROM r
ORDER BY revenue DESC, customer_id
LIMIT 10
