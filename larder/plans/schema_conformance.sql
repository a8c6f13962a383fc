-- Values that break each declared column of customers and orders.
WITH ck AS (SELECT customer_id, count(*) AS n FROM shop_customers GROUP BY customer_id),
ok AS (SELECT order_id, count(*) AS n FROM shop_orders GROUP BY order_id)
SELECT 'customers' AS table_name, 'customer_id' AS column_name, 'BIGINT' AS declared_type,
       coalesce(sum(n) FILTER (WHERE customer_id IS NULL OR n > 1), 0)::BIGINT AS violations FROM ck
UNION ALL SELECT 'customers', 'customer_name', 'VARCHAR(255)',
       count(*) FILTER (WHERE length(customer_name) > 255)::BIGINT FROM shop_customers
UNION ALL SELECT 'orders', 'order_id', 'BIGINT',
       coalesce(sum(n) FILTER (WHERE order_id IS NULL OR n > 1), 0)::BIGINT FROM ok
UNION ALL SELECT 'orders', 'customer_id', 'BIGINT',
       count(*)::BIGINT FROM shop_orders o WHERE customer_id IS NOT NULL
       AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'orders', 'total_amount', 'DECIMAL(10,2)',
       count(*) FILTER (WHERE abs(total_amount) >= 100000000)::BIGINT FROM shop_orders
UNION ALL SELECT 'orders', 'order_date', 'DATETIME', 0::BIGINT
