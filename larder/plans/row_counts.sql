-- Rows per table.
SELECT 'customer_csv' AS table_name, count(*)::BIGINT AS row_count FROM customer_csv
UNION ALL SELECT 'order_csv', count(*)::BIGINT FROM order_csv
UNION ALL SELECT 'shop_customers', count(*)::BIGINT FROM shop_customers
UNION ALL SELECT 'shop_orders', count(*)::BIGINT FROM shop_orders
