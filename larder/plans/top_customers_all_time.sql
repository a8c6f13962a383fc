-- Ten highest-revenue customers over all dated, non-negative joined orders.
WITH v AS (
    SELECT o.* FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
    WHERE o.order_date IS NOT NULL AND o.total_amount >= 0
), r AS (
    SELECT customer_id, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue FROM v GROUP BY customer_id
)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_id) AS INTEGER) AS rank,
       customer_id, revenue
FROM r
ORDER BY revenue DESC, customer_id
LIMIT 10
