-- Customers whose features after merging both exports differ from those of the stored tables.
WITH before AS (SELECT * FROM @customer_features), merged_customers AS (SELECT * FROM @upsert_customers_from_file),
merged_orders AS (SELECT * FROM @upsert_orders_from_file), after AS (
    WITH shop_customers AS (SELECT * FROM merged_customers), shop_orders AS (SELECT * FROM merged_orders)
    SELECT * FROM @customer_features
)
SELECT a.customer_id, a.customer_name, b.total_orders AS old_total_orders, a.total_orders AS new_total_orders,
       b.total_revenue AS old_total_revenue, a.total_revenue AS new_total_revenue,
       b.repeat_customer AS old_repeat_customer, a.repeat_customer AS new_repeat_customer
FROM after a LEFT JOIN before b ON a.customer_id = b.customer_id
WHERE b.customer_id IS NULL OR a.customer_name IS DISTINCT FROM b.customer_name
   OR a.total_orders <> b.total_orders OR a.total_revenue <> b.total_revenue
