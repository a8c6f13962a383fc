-- Accuracy of the rule revenue > 10000 per split.
WITH f AS (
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
), ts AS (
    SELECT customer_id, total_orders, CAST(total_revenue AS DOUBLE) AS total_revenue,
           CAST(repeat_customer AS INTEGER) AS label
    FROM f
), sp AS (
    SELECT ts.*,
           CAST(('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8))::BIGINT % 100 AS INTEGER) AS bucket
    FROM ts
), pr AS (
    SELECT *, CASE WHEN bucket < 70 THEN 'train' WHEN bucket < 85 THEN 'validation' ELSE 'test' END AS split,
           CAST(total_revenue > 10000 AS INTEGER) AS prediction
    FROM sp
),
acc AS (
    SELECT s.split, count(pr.customer_id)::BIGINT AS rows,
           CAST(count(*) FILTER (WHERE pr.label = pr.prediction) AS DOUBLE) / nullif(count(pr.customer_id), 0) AS accuracy
    FROM (VALUES ('train'), ('validation'), ('test')) s(split) LEFT JOIN pr ON pr.split = s.split
    GROUP BY s.split
)
SELECT split, rows, accuracy FROM acc
