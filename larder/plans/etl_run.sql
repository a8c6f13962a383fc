-- Rows read from each export and written to each table.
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
typed_c AS (
    SELECT src_file, src_line,
           CASE WHEN (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN NULL ELSE CAST(CAST(customer_id AS DECIMAL(38,6)) AS BIGINT) END AS customer_id,
           CASE WHEN (name IS NULL OR name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN NULL ELSE name END AS customer_name
    FROM customer_csv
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
ranked_c AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY src_file, src_line) AS rn
    FROM typed_c WHERE customer_id IS NOT NULL
),
ingested_c AS (SELECT customer_id, customer_name, src_file, src_line FROM ranked_c WHERE rn = 1)
SELECT 'customers' AS table_name, (SELECT count(*) FROM customer_csv)::BIGINT AS rows_read,
       (SELECT count(*) FROM ingested_c)::BIGINT AS rows_written
UNION ALL
SELECT 'orders', (SELECT count(*) FROM order_csv)::BIGINT, (SELECT count(*) FROM ingested)::BIGINT
