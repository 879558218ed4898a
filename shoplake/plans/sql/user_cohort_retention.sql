-- uses: fact_order_items
WITH lines AS (SELECT *, date_trunc('month', order_date) AS month FROM fact_order_items WHERE user_sk IS NOT NULL AND order_date IS NOT NULL),
     cohorts AS (SELECT user_sk, min(month) AS cohort_month FROM lines GROUP BY user_sk),
     sizes AS (SELECT cohort_month, count(*) AS cohort_users FROM cohorts GROUP BY cohort_month)
SELECT CAST(cohort_month AS date) AS cohort_month, CAST(date_diff('month', cohort_month, month) AS int) AS months_since, any_value(cohort_users) AS cohort_users,
       count(DISTINCT user_sk) AS users, count(DISTINCT order_id) AS orders, CAST(sum(order_total_line) AS decimal(26,4)) AS revenue,
       count(DISTINCT user_sk) / any_value(cohort_users) AS retention
FROM lines JOIN cohorts USING (user_sk) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, month
