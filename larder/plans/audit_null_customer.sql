-- Order export lines without a customer id.
SELECT src_file, src_line, id, customer_id FROM order_csv WHERE (customer_id IS NULL OR customer_id IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '<NA>', '#N/A'))
