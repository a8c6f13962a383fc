-- Stored orders with an amount of zero or below.
SELECT order_id, total_amount, order_date, customer_id FROM shop_orders WHERE total_amount <= 0
