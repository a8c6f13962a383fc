-- The customers table loaded from the customer export.
WITH typed_c AS (
    SELECT src_file, src_line,
           CASE WHEN (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN NULL ELSE CAST(CAST(customer_id AS DECIMAL(38,6)) AS BIGINT) END AS customer_id,
           CASE WHEN (name IS NULL OR name IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A')) THEN NULL ELSE name END AS customer_name
    FROM customer_csv
),
ranked_c AS (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY src_file, src_line) AS rn
    FROM typed_c WHERE customer_id IS NOT NULL
),
ingested_c AS (SELECT customer_id, customer_name, src_file, src_line FROM ranked_c WHERE rn = 1)
SELECT customer_id, customer_name FROM ingested_c
