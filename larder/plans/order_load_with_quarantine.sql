-- Order export lines that are not loaded, with the first reason that removes each.
WITH named AS (
    SELECT row_number() OVER (ORDER BY src_file, src_line) AS line, *,
           ['', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'] AS missing
    FROM order_csv
), typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(id, '[+-]?[0-9]+(\.0*)?')
                THEN TRY_CAST(regexp_extract(id, '^[+-]?[0-9]+') AS BIGINT) END AS order_key,
           CASE WHEN regexp_full_match(customer_id, '[+-]?[0-9]+(\.0*)?')
                THEN TRY_CAST(regexp_extract(customer_id, '^[+-]?[0-9]+') AS BIGINT) END AS customer_key,
           CASE WHEN regexp_full_match(total_amount, '[+-]?[0-9]+(\.[0-9]{0,2}0*)?')
                THEN TRY_CAST(total_amount AS DECIMAL(18,2)) END AS amount,
           CASE WHEN regexp_full_match(created_at, '[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
                THEN TRY_CAST(created_at AS TIMESTAMP) END AS created
    FROM named
), read AS (
    SELECT *, (id IS NULL OR id IN missing OR order_key IS NOT NULL)
          AND (customer_id IS NULL OR customer_id IN missing OR customer_key IS NOT NULL)
          AND (total_amount IS NULL OR total_amount IN missing OR amount IS NOT NULL)
          AND (created_at IS NULL OR created_at IN missing OR created IS NOT NULL) AS readable
    FROM typed
), reasoned AS (
    SELECT *, CASE WHEN NOT readable THEN 'unreadable_value'
                   WHEN (SELECT bool_or(amount < 0) FROM read WHERE readable) AND NOT coalesce(amount >= 0, false)
                        THEN 'negative_or_null_amount'
                   WHEN customer_key IS NULL THEN 'missing_customer_id' END AS reason
    FROM read
), kept AS (
    SELECT order_key, arg_min(src_file, line) AS kept_file, arg_min(src_line, line) AS kept_line, min(line) AS kept
    FROM reasoned WHERE reason IS NULL GROUP BY order_key
)
SELECT src_file, src_line, id, customer_id, total_amount, created_at, coalesce(reason, 'duplicate_key') AS reason,
       CASE WHEN reason IS NULL THEN kept_file END AS kept_file, CASE WHEN reason IS NULL THEN kept_line END AS kept_line
FROM reasoned LEFT JOIN kept ON kept.order_key IS NOT DISTINCT FROM reasoned.order_key
WHERE reason IS NOT NULL OR line <> kept
