-- Distinct (customer, amount) pairs of the stored orders.
SELECT DISTINCT customer_id, total_amount FROM shop_orders
