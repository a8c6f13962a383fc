-- Months whose orders differ between the stored orders and the orders merged with the export.
WITH versions AS (
    SELECT order_id, CAST(total_amount AS DECIMAL(18,2)) AS total_amount, order_date, customer_id, 0 AS merged FROM shop_orders
    UNION ALL
    SELECT order_id, CAST(total_amount AS DECIMAL(18,2)), order_date, customer_id, 1 FROM @upsert_orders_from_file
), changed AS (
    SELECT DISTINCT date_trunc('month', order_date) AS month
    FROM (SELECT order_id, total_amount, order_date, customer_id FROM versions
          GROUP BY ALL HAVING sum(merged) <> sum(1 - merged))
)
SELECT CAST(date_trunc('month', order_date) AS DATE) AS month,
       count(*) FILTER (merged = 0) AS orders_before, count(*) FILTER (merged = 1) AS orders_after,
       CAST(coalesce(sum(total_amount) FILTER (merged = 0), 0) AS DECIMAL(28,2)) AS revenue_before,
       CAST(coalesce(sum(total_amount) FILTER (merged = 1), 0) AS DECIMAL(28,2)) AS revenue_after
FROM versions JOIN changed ON changed.month IS NOT DISTINCT FROM date_trunc('month', order_date)
GROUP BY 1
