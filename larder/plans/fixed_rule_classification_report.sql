-- Per-class precision, recall, F1 and support of the rule revenue > 10000.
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
cm AS (
    SELECT count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
           count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
           count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn,
           count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp
    FROM pr
),
m AS (
    SELECT coalesce(CAST(tn AS DOUBLE) / nullif(tn + fn, 0), 0) AS p0, coalesce(CAST(tn AS DOUBLE) / nullif(tn + fp, 0), 0) AS r0, tn + fp AS s0,
           coalesce(CAST(tp AS DOUBLE) / nullif(tp + fp, 0), 0) AS p1, coalesce(CAST(tp AS DOUBLE) / nullif(tp + fn, 0), 0) AS r1, tp + fn AS s1,
           coalesce(CAST(tn + tp AS DOUBLE) / nullif(tn + fp + fn + tp, 0), 0) AS acc, tn + fp + fn + tp AS n
    FROM cm
), fm AS (
    SELECT *, coalesce(2 * p0 * r0 / nullif(p0 + r0, 0), 0) AS f0, coalesce(2 * p1 * r1 / nullif(p1 + r1, 0), 0) AS f1 FROM m
)
SELECT '0' AS class, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM fm
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM fm
UNION ALL SELECT 'accuracy', NULL, NULL, acc, n::BIGINT FROM fm
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM fm
UNION ALL SELECT 'weighted avg', coalesce((p0 * s0 + p1 * s1) / nullif(n, 0), 0), coalesce((r0 * s0 + r1 * s1) / nullif(n, 0), 0),
                 coalesce((f0 * s0 + f1 * s1) / nullif(n, 0), 0), n::BIGINT FROM fm
