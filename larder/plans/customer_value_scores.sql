-- Scores of 1 to 5: one more for each fifth of the customers that lies strictly below.
WITH per_customer AS (
    SELECT o.customer_id, max(o.order_date) AS last_order, count(*) AS orders,
           CAST(sum(CAST(o.total_amount AS DECIMAL(18,2))) AS DECIMAL(28,2)) AS revenue
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
    WHERE o.order_date IS NOT NULL AND o.total_amount >= 0
    GROUP BY o.customer_id
)
SELECT *,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_order) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS INTEGER) AS revenue_score
FROM per_customer
