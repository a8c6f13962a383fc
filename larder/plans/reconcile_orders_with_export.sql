-- Orders that the stored table and the cleaned export do not hold alike.
WITH typed AS (
    SELECT src_file, src_line,
           CASE WHEN (id IS NULL OR id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN NULL ELSE CAST(CAST(id AS DECIMAL(38,6)) AS BIGINT) END AS order_id,
           CASE WHEN (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN NULL ELSE CAST(CAST(customer_id AS DECIMAL(38,6)) AS BIGINT) END AS customer_id,
           CASE WHEN (total_amount IS NULL OR total_amount IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN NULL ELSE CAST(total_amount AS DECIMAL(18,2)) END AS total_amount,
           CASE WHEN (created_at IS NULL OR created_at IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN NULL
                WHEN length(created_at) = 10 THEN CAST(strptime(created_at, '%Y-%m-%d') AS TIMESTAMP)
                ELSE CAST(strptime(created_at, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) END AS created_at
    FROM order_csv
),
neg AS (SELECT coalesce(bool_or(total_amount < 0), false) AS any_neg FROM typed),
signed AS (SELECT typed.* FROM typed, neg WHERE NOT neg.any_neg OR total_amount >= 0),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_file, src_line) AS rn
    FROM signed WHERE customer_id IS NOT NULL
),
ingested AS (
    SELECT order_id, total_amount, CAST(created_at AS DATE) AS order_date, customer_id, src_file, src_line
    FROM ranked WHERE rn = 1
),
e AS (SELECT * FROM ingested WHERE order_id IS NOT NULL),
s AS (SELECT * FROM shop_orders WHERE order_id IS NOT NULL),
found AS (
    SELECT coalesce(s.order_id, e.order_id) AS order_id,
           CASE WHEN s.order_id IS NULL THEN 'missing_in_store'
                WHEN e.order_id IS NULL AND s.order_date >= (SELECT min(order_date) FROM e) THEN 'missing_in_export'
                WHEN e.order_id IS NOT NULL AND (s.customer_id, s.total_amount, s.order_date)
                     IS DISTINCT FROM (e.customer_id, e.total_amount, e.order_date) THEN 'different' END AS finding,
           s.customer_id AS stored_customer_id, e.customer_id AS export_customer_id,
           s.total_amount AS stored_amount, e.total_amount AS export_amount,
           s.order_date AS stored_date, e.order_date AS export_date
    FROM s FULL JOIN e ON s.order_id = e.order_id
)
SELECT * FROM found WHERE finding IS NOT NULL
