-- uses: fact_order_items
WITH sold AS (SELECT order_date, count(DISTINCT order_id) AS orders, sum(order_total_line) AS revenue
              FROM fact_order_items WHERE order_date IS NOT NULL GROUP BY order_date),
days AS (SELECT CAST(unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS date) AS date_day FROM sold),
daily AS (SELECT date_day, coalesce(orders, 0) AS orders, coalesce(revenue, 0) AS revenue FROM days LEFT JOIN sold ON order_date = date_day),
totals AS (
  SELECT d.date_day, d.orders, CAST(d.revenue AS decimal(26,4)) AS revenue,
         (SELECT sum(revenue) FROM daily p WHERE p.date_day BETWEEN date_trunc('month', d.date_day) AND d.date_day) AS month_to_date,
         (SELECT sum(revenue) FROM daily p WHERE p.date_day BETWEEN date_trunc('quarter', d.date_day) AND d.date_day) AS quarter_to_date,
         (SELECT sum(revenue) FROM daily p WHERE p.date_day BETWEEN date_trunc('year', d.date_day) AND d.date_day) AS year_to_date
  FROM daily d)
SELECT t.date_day, t.orders, t.revenue, CAST(t.month_to_date AS decimal(36,4)) AS month_to_date,
       CAST(t.quarter_to_date AS decimal(36,4)) AS quarter_to_date, CAST(t.year_to_date AS decimal(36,4)) AS year_to_date,
       CAST(y.month_to_date AS decimal(36,4)) AS month_last_year, CAST(y.quarter_to_date AS decimal(36,4)) AS quarter_last_year,
       CAST(y.year_to_date AS decimal(36,4)) AS year_last_year
FROM totals t LEFT JOIN totals y ON y.date_day = CAST(t.date_day - INTERVAL 1 YEAR AS date)
