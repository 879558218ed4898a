-- uses: fact_order_items, dim_users
WITH buyers AS (
  SELECT user_sk, min(order_date) AS first_order, max(order_date) AS last_order, count(DISTINCT order_id) AS orders,
         CAST(coalesce(sum(quantity), 0) AS bigint) AS units, CAST(coalesce(sum(order_total_line), 0) AS decimal(26,4)) AS revenue
  FROM fact_order_items WHERE user_sk IS NOT NULL GROUP BY user_sk),
scored AS (
  SELECT *, 1 + 5 * (rank() OVER (ORDER BY last_order NULLS FIRST) - 1) // count(*) OVER () AS recency,
         1 + 5 * (rank() OVER (ORDER BY orders) - 1) // count(*) OVER () AS frequency,
         1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER () AS monetary
  FROM buyers)
SELECT u.user_sk, u.user_id, first_order, last_order, coalesce(orders, 0) AS orders, coalesce(units, 0) AS units,
       CAST(coalesce(revenue, 0) AS decimal(26,4)) AS revenue, CAST(recency AS int) AS recency_score,
       CAST(frequency AS int) AS frequency_score, CAST(monetary AS int) AS monetary_score
FROM dim_users u LEFT JOIN scored USING (user_sk)
