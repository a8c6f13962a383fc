-- Customer ids on more than one export line, or missing, with their names.
WITH typed_c AS (
    SELECT src_file, src_line,
           CASE WHEN (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN NULL ELSE CAST(CAST(customer_id AS DECIMAL(38,6)) AS BIGINT) END AS customer_id,
           CASE WHEN (name IS NULL OR name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN NULL ELSE name END AS customer_name
    FROM customer_csv
),
g AS (
    SELECT customer_id, count(*)::BIGINT AS lines,
           (count(DISTINCT customer_name) + max(CASE WHEN customer_name IS NULL THEN 1 ELSE 0 END))::BIGINT AS names,
           (list(customer_name ORDER BY src_file, src_line))[1] AS kept_name
    FROM typed_c GROUP BY customer_id
)
SELECT customer_id, lines, names, kept_name FROM g WHERE lines > 1 OR customer_id IS NULL
