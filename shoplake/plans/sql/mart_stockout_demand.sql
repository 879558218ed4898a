-- uses: fact_events, product_price_history
WITH demand AS (
  SELECT e.product_id, e.event_type,
         CASE WHEN v.product_id IS NULL THEN 'unknown' WHEN v.inventory > 0 THEN 'in stock' ELSE 'sold out' END AS stock
  FROM fact_events e LEFT JOIN product_price_history v ON v.product_id = e.product_id
       AND e.event_created_at >= v.valid_from AND (v.valid_to IS NULL OR e.event_created_at < v.valid_to)
  WHERE e.product_id IS NOT NULL AND e.event_type IN ('page_view', 'add_to_cart'))
SELECT product_id,
       count(*) FILTER (WHERE event_type = 'page_view' AND stock = 'in stock') AS page_views_in_stock,
       count(*) FILTER (WHERE event_type = 'page_view' AND stock = 'sold out') AS page_views_sold_out,
       count(*) FILTER (WHERE event_type = 'page_view' AND stock = 'unknown') AS page_views_unknown,
       count(*) FILTER (WHERE event_type = 'add_to_cart' AND stock = 'in stock') AS add_to_carts_in_stock,
       count(*) FILTER (WHERE event_type = 'add_to_cart' AND stock = 'sold out') AS add_to_carts_sold_out,
       count(*) FILTER (WHERE event_type = 'add_to_cart' AND stock = 'unknown') AS add_to_carts_unknown
FROM demand GROUP BY product_id
