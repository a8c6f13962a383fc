-- Dates, filter limits and headline numbers of the saved dashboard views.
WITH views(view, from_date, to_date, min_amount, min_orders) AS (
    VALUES ('everything', NULL::DATE, NULL::DATE, 0, 1),
           ('year_2022', DATE '2022-01-01', DATE '2022-12-31', 0, 1),
           ('since_november', DATE '2023-11-01', NULL, 0, 1),
           ('big_orders', NULL, NULL, 5000, 1),
           ('regulars', NULL, DATE '2023-06-30', 0, 10)
),
joined AS (SELECT o.* FROM shop_orders o JOIN shop_customers c ON o.customer_id = c.customer_id),
dated AS (
    SELECT view, min_amount, min_orders,
           coalesce(from_date, (SELECT min(order_date) FROM joined)) AS start_date,
           coalesce(to_date, (SELECT max(order_date) FROM joined)) AS end_date
    FROM views
),
in_range AS (SELECT * FROM dated JOIN joined ON order_date BETWEEN start_date AND end_date),
limits AS (SELECT view, CAST(floor(max(total_amount)) AS BIGINT) AS max_amount FROM in_range GROUP BY view),
spent AS (
    SELECT *, count(*) OVER (PARTITION BY view, customer_id) AS orders FROM in_range WHERE total_amount >= min_amount
),
numbers AS (
    SELECT view, max(orders) AS max_orders,
           sum(total_amount) FILTER (orders >= min_orders) AS revenue,
           count(DISTINCT customer_id) FILTER (orders >= min_orders) AS customers,
           count(DISTINCT order_id) FILTER (orders >= min_orders) AS order_ids
    FROM spent GROUP BY view
)
SELECT view, start_date, end_date, coalesce(max_amount, 0) AS max_amount, coalesce(max_orders, 0) AS max_orders,
       CAST(coalesce(revenue, 0) AS DECIMAL(28,2)) AS total_revenue,
       coalesce(customers, 0) AS unique_customers, coalesce(order_ids, 0) AS total_orders
FROM dated LEFT JOIN limits USING (view) LEFT JOIN numbers USING (view)
