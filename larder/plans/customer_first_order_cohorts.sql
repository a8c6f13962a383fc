-- Customers by month of first order, and what they do in each month.
WITH kept AS (
    SELECT o.customer_id, o.total_amount, CAST(date_trunc('month', o.order_date) AS DATE) AS order_month
    FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
    WHERE o.order_date IS NOT NULL AND o.total_amount >= 0
),
firsts AS (SELECT customer_id, min(order_month) AS cohort_month FROM kept GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS cohort_customers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, order_month, cohort_customers,
       count(DISTINCT customer_id) AS active_customers, CAST(sum(total_amount) AS DECIMAL(28,2)) AS revenue
FROM kept JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, order_month, cohort_customers
