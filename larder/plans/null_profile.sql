-- Nulls per column of the stored tables, and rows with any null.
SELECT table_name, column_name, null_count, null_count > 0 AS has_nulls FROM (
SELECT 'shop_customers' AS table_name, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS null_count FROM shop_customers
UNION ALL SELECT 'shop_customers', 'customer_name', count(*) FILTER (WHERE customer_name IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_customers', '*', count(*) FILTER (WHERE customer_id IS NULL OR customer_name IS NULL) FROM shop_customers
UNION ALL SELECT 'shop_orders', 'order_id', count(*) FILTER (WHERE order_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'total_amount', count(*) FILTER (WHERE total_amount IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'order_date', count(*) FILTER (WHERE order_date IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'customer_id', count(*) FILTER (WHERE customer_id IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', '*', count(*) FILTER (WHERE order_id IS NULL OR total_amount IS NULL OR order_date IS NULL OR customer_id IS NULL) FROM shop_orders
)
