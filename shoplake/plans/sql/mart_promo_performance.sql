-- uses: fact_order_items, dim_promos, promo_discount_history
WITH lines AS (SELECT f.*, d.promo_id FROM fact_order_items f LEFT JOIN dim_promos d ON d.promo_sk = f.promo_sk),
     then_valid AS (
  SELECT o.promo_sk, sum(coalesce(h.promo_value, 0)) AS discount
  FROM (SELECT DISTINCT promo_sk, promo_id, order_id, order_created_at FROM lines WHERE order_id IS NOT NULL) o
  LEFT JOIN promo_discount_history h ON h.promo_id = o.promo_id AND o.order_created_at >= h.valid_from
       AND (h.valid_to IS NULL OR o.order_created_at < h.valid_to)
  GROUP BY o.promo_sk)
SELECT l.promo_sk, l.promo_id, count(DISTINCT l.order_id) AS orders, count(DISTINCT l.user_sk) AS users,
       CAST(sum(l.order_total_line) AS decimal(26,4)) AS revenue, CAST(sum(l.promo_amount_line) AS decimal(22,2)) AS discount_booked,
       CAST(coalesce((SELECT any_value(t.discount) FROM then_valid t WHERE t.promo_sk IS NOT DISTINCT FROM l.promo_sk), 0) AS decimal(22,2)) AS discount_at_order
FROM lines l GROUP BY l.promo_sk, l.promo_id
