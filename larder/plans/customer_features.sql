-- Feature table: distinct pairs inside the fences, counted and summed per stored customer.
WITH p AS (SELECT DISTINCT customer_id, total_amount FROM shop_orders),
q AS (
    SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS q3
    FROM p WHERE total_amount IS NOT NULL
), kept AS (
    SELECT p.* FROM p, q
    WHERE CAST(p.total_amount AS DOUBLE) BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
), t AS (
    SELECT customer_id, count(*) AS n, sum(total_amount) AS revenue FROM kept GROUP BY customer_id
), c AS (SELECT DISTINCT customer_id, customer_name FROM shop_customers)
SELECT c.customer_id, c.customer_name,
       CAST(coalesce(t.n, 0) AS INTEGER) AS total_orders,
       CAST(coalesce(t.revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(coalesce(t.n, 0) > 1 AS INTEGER) AS repeat_customer
FROM c LEFT JOIN t ON c.customer_id = t.customer_id
