-- Joined orders of 2023 of at least 1000, of customers with at least 5 such orders.
WITH j AS (
    SELECT o.order_id, o.total_amount, o.order_date, o.customer_id, c.customer_name
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
), f AS (
    SELECT * FROM j
    WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND total_amount >= 1000
)
SELECT * FROM f
WHERE customer_id IN (SELECT customer_id FROM f GROUP BY customer_id HAVING count(*) >= 5)
