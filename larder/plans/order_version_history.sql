-- Versions of each order: consecutive lines, in file order, with equal values.
WITH marked AS (
    SELECT *, CASE WHEN row_number() OVER in_order = 1
                     OR customer_id IS DISTINCT FROM lag(customer_id) OVER in_order
                     OR total_amount IS DISTINCT FROM lag(total_amount) OVER in_order
                     OR created_at IS DISTINCT FROM lag(created_at) OVER in_order THEN 1 ELSE 0 END AS starts
    FROM @typed_order_rows WHERE order_id IS NOT NULL
    WINDOW in_order AS (PARTITION BY order_id ORDER BY src_file, src_line)
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY order_id ORDER BY src_file, src_line
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM marked
), versions AS (
    SELECT order_id, CAST(version AS INTEGER) AS version, customer_id, total_amount, created_at,
           CAST(try_strptime(regexp_extract(min(src_file), 'orders_([0-9]{8})', 1), '%Y%m%d') AS DATE) AS valid_from,
           count(*) AS lines
    FROM numbered GROUP BY order_id, version, customer_id, total_amount, created_at
)
SELECT order_id, version, customer_id, total_amount, created_at, valid_from,
       lead(valid_from) OVER (PARTITION BY order_id ORDER BY version) AS valid_to, lines
FROM versions
