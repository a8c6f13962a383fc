-- Revenue per order week, and how much of it had arrived in export files by then.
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
dated AS (
    SELECT total_amount, CAST(date_trunc('week', order_date) AS DATE) + 6 AS week_end,
           CAST(try_strptime(regexp_extract(src_file, 'orders_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS arrival
    FROM ingested WHERE order_date IS NOT NULL
)
SELECT week_end,
       CAST(coalesce(sum(total_amount), 0) AS DECIMAL(28,2)) AS revenue,
       CAST(coalesce(sum(total_amount) FILTER (arrival <= week_end), 0) AS DECIMAL(28,2)) AS by_week_end,
       CAST(coalesce(sum(total_amount) FILTER (arrival <= week_end + 7), 0) AS DECIMAL(28,2)) AS after_7_days,
       CAST(coalesce(sum(total_amount) FILTER (arrival <= week_end + 30), 0) AS DECIMAL(28,2)) AS after_30_days,
       max(arrival) AS last_arrival
FROM dated GROUP BY week_end
