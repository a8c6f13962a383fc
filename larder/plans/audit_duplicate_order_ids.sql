-- Order ids on more than one export line, or missing.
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
g AS (
    SELECT order_id, count(*)::BIGINT AS lines,
           count(DISTINCT (customer_id, total_amount, created_at))::BIGINT AS versions,
           min((src_file, src_line)) AS first
    FROM typed GROUP BY order_id
)
SELECT order_id, lines, versions, first[1] AS first_file, first[2] AS first_line
FROM g WHERE lines > 1 OR order_id IS NULL
