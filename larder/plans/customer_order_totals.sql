-- Plain order count and revenue per customer id.
SELECT customer_id, count(*)::BIGINT AS total_orders,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS total_revenue
FROM shop_orders GROUP BY customer_id
