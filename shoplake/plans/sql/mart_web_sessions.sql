-- uses: fact_events, fact_order_items
WITH e AS (SELECT * FROM fact_events WHERE session_id IS NOT NULL),
     orders AS (SELECT DISTINCT session_id, order_id FROM e WHERE event_type = 'checkout' AND order_id IS NOT NULL),
     carts AS (SELECT DISTINCT session_id, product_sk FROM e WHERE event_type = 'add_to_cart' AND product_sk IS NOT NULL),
     bought AS (SELECT o.session_id, f.product_sk, f.order_total_line FROM orders o JOIN fact_order_items f USING (order_id)),
     revenue AS (SELECT session_id, sum(order_total_line) AS revenue FROM bought GROUP BY session_id),
     n_orders AS (SELECT session_id, count(*) AS n FROM orders GROUP BY session_id),
     n_carts AS (SELECT session_id, count(*) AS n FROM carts GROUP BY session_id),
     n_bought AS (SELECT session_id, count(*) AS n FROM (SELECT * FROM carts INTERSECT SELECT session_id, product_sk FROM bought) AS both_sets GROUP BY session_id)
SELECT e.session_id, min(event_created_at) AS session_start, max(event_created_at) AS session_end, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'page_view') AS page_views, count(*) FILTER (WHERE event_type = 'add_to_cart') AS add_to_carts,
       coalesce(any_value(c.n), 0) AS carted_products, coalesce(any_value(o.n), 0) AS orders, coalesce(any_value(b.n), 0) AS bought_products,
       CAST(coalesce(any_value(r.revenue), 0) AS decimal(26,4)) AS revenue
FROM e LEFT JOIN n_carts c USING (session_id) LEFT JOIN n_orders o USING (session_id) LEFT JOIN n_bought b USING (session_id) LEFT JOIN revenue r USING (session_id)
GROUP BY e.session_id
