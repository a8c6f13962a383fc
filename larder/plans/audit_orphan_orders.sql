-- Stored orders whose customer is not a stored customer.
SELECT order_id, total_amount, order_date, customer_id FROM shop_orders o
WHERE customer_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
