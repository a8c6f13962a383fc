-- Weekly revenue (weeks end on Sunday) of the narrowed dashboard view, gaps filled with 0.
WITH j AS (
    SELECT o.* FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id
), f AS (
    SELECT * FROM j
    WHERE order_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-31' AND total_amount >= 1000
), v AS (
    SELECT * FROM f
    WHERE customer_id IN (SELECT customer_id FROM f GROUP BY customer_id HAVING count(*) >= 5)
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
