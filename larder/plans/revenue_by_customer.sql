-- Revenue and order count per customer over all joined orders.
SELECT o.customer_id,
       CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(28,2)) AS revenue,
       count(*)::BIGINT AS orders
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
GROUP BY o.customer_id
