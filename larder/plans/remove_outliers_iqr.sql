-- Distinct pairs whose amount lies inside the global IQR fences.
WITH p AS (SELECT DISTINCT customer_id, total_amount FROM shop_orders),
q AS (
    SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS q3
    FROM p WHERE total_amount IS NOT NULL
)
SELECT p.customer_id, p.total_amount
FROM p, q
WHERE CAST(p.total_amount AS DOUBLE) BETWEEN q.q1 - 1.5 * (q.q3 - q.q1) AND q.q3 + 1.5 * (q.q3 - q.q1)
