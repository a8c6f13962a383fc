-- Headline numbers over all dated, non-negative joined orders.
SELECT CAST(coalesce(sum(o.total_amount), 0) AS DECIMAL(28,2)) AS total_revenue,
       count(DISTINCT o.customer_id)::BIGINT AS unique_customers,
       count(DISTINCT o.order_id)::BIGINT AS total_orders
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_date IS NOT NULL AND o.total_amount >= 0
