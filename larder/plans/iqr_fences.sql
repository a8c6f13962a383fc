-- Exact quartiles (linear interpolation) and IQR fences over the distinct pairs' amounts.
WITH p AS (SELECT DISTINCT customer_id, total_amount FROM shop_orders),
q AS (
    SELECT quantile_cont(CAST(total_amount AS DOUBLE), 0.25) AS q1,
           quantile_cont(CAST(total_amount AS DOUBLE), 0.75) AS q3
    FROM p WHERE total_amount IS NOT NULL
)
SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
FROM q
