-- uses: fact_events, fact_order_items, dim_products
WITH ev AS (
  SELECT product_sk,
         count(*) FILTER (WHERE event_type = 'page_view') AS v,
         count(*) FILTER (WHERE event_type = 'add_to_cart') AS c,
         count(DISTINCT CASE WHEN event_type = 'add_to_cart' THEN user_sk END) AS cu
  FROM fact_events WHERE product_sk IS NOT NULL AND event_type IN ('page_view', 'add_to_cart')
  GROUP BY product_sk
), pu AS (
  SELECT product_sk, count(DISTINCT order_id) AS po, sum(quantity) AS pq, sum(order_total_line) AS pr
  FROM fact_order_items GROUP BY product_sk
), keys AS (
  SELECT product_sk FROM ev UNION SELECT product_sk FROM pu
), base AS (
  SELECT k.product_sk, p.product_id, p.product_name,
         CAST(coalesce(ev.v, 0) AS BIGINT) AS page_view_events,
         CAST(coalesce(ev.c, 0) AS BIGINT) AS add_to_cart_events,
         CAST(coalesce(ev.cu, 0) AS BIGINT) AS add_to_cart_users,
         CAST(coalesce(pu.po, 0) AS BIGINT) AS purchase_orders,
         CAST(coalesce(pu.pq, 0) AS BIGINT) AS purchase_quantity,
         CAST(coalesce(pu.pr, 0) AS DECIMAL(26,4)) AS purchase_revenue
  FROM keys k
  LEFT JOIN ev ON k.product_sk = ev.product_sk
  LEFT JOIN pu ON k.product_sk = pu.product_sk
  LEFT JOIN dim_products p ON k.product_sk = p.product_sk
), rated AS (
  SELECT *,
         CASE WHEN page_view_events = 0 THEN NULL ELSE CAST(add_to_cart_events AS DOUBLE) / page_view_events END AS view_to_add_to_cart_rate,
         CASE WHEN add_to_cart_events = 0 THEN NULL ELSE CAST(purchase_orders AS DOUBLE) / add_to_cart_events END AS add_to_cart_to_purchase_rate
  FROM base
)
SELECT *,
  CAST(row_number() OVER (ORDER BY purchase_quantity DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank_by_quantity,
  CAST(row_number() OVER (ORDER BY purchase_revenue DESC, product_id ASC NULLS LAST) AS INTEGER) AS rank_by_revenue,
  CAST(row_number() OVER (ORDER BY view_to_add_to_cart_rate DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS rank_by_view_to_cart_rate
FROM rated
