-- Weekly revenue (weeks end on Sunday) over all dated, non-negative joined orders, gaps filled.
WITH v AS (
    SELECT o.* FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
    WHERE o.order_date IS NOT NULL AND o.total_amount >= 0
), w AS (
    SELECT CAST(order_date + (7 - isodow(order_date)) * INTERVAL 1 DAY AS DATE) AS week_end,
           sum(total_amount) AS revenue
    FROM v GROUP BY 1
), cal AS (
    SELECT CAST(unnest(generate_series(min(week_end), max(week_end), INTERVAL 7 DAY)) AS DATE) AS week_end
    FROM w HAVING count(*) > 0
)
SELECT cal.week_end, CAST(coalesce(w.revenue, 0) AS DECIMAL(28,2)) AS revenue
FROM cal LEFT JOIN w USING (week_end)
