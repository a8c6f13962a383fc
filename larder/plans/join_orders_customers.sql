-- Orders joined to existing customers.
SELECT o.order_id, o.total_amount, o.order_date, o.customer_id, c.customer_name
FROM shop_orders o
JOIN shop_customers c ON o.customer_id = c.customer_id
