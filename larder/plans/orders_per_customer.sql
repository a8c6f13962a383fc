-- Orders per customer of the 2023 view with amounts of at least 1000.
SELECT o.customer_id, count(*)::BIGINT AS orders
FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
WHERE o.order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND o.total_amount >= 1000
GROUP BY o.customer_id
