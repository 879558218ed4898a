-- uses: stg_order_items, stg_orders, dim_promos
-- Exact allocation in integers: cents and units of 1e-8, rounded half away from zero.
WITH lines AS (
  SELECT order_items_id, order_id, product_id, quantity, date_load FROM stg_order_items
  QUALIFY row_number() OVER (PARTITION BY order_items_id ORDER BY date_load DESC) = 1
), headers AS (
  SELECT * FROM stg_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY date_load DESC) = 1
), qty AS (
  SELECT order_id, CAST(sum(quantity) AS HUGEINT) AS n FROM lines GROUP BY order_id
), amounts AS (
  SELECT h.order_id, h.shipping_cost, h.order_cost, h.order_total, p.promo_value
  FROM headers h LEFT JOIN dim_promos p ON h.promo_id = p.promo_id
), base AS (
  SELECT l.*, q.n, a.shipping_cost, a.order_cost, a.order_total,
         CAST(coalesce(a.promo_value, 0) AS DECIMAL(12,2)) AS promo_order,
         CAST(l.quantity AS HUGEINT) AS qh
  FROM lines l LEFT JOIN qty q ON l.order_id = q.order_id LEFT JOIN amounts a ON l.order_id = a.order_id
), units AS (
  SELECT *,
    CASE WHEN shipping_cost IS NULL OR n IS NULL OR n = 0 THEN NULL ELSE
      sign(CAST(shipping_cost * 100 AS HUGEINT)) * sign(n)
      * ((2 * abs(CAST(shipping_cost * 100 AS HUGEINT)) * 1000000 + abs(n)) // (2 * abs(n))) END AS ship_u,
    CASE WHEN order_cost IS NULL OR n IS NULL OR n = 0 THEN NULL ELSE
      sign(CAST(order_cost * 100 AS HUGEINT)) * sign(n)
      * ((2 * abs(CAST(order_cost * 100 AS HUGEINT)) * 1000000 + abs(n)) // (2 * abs(n))) END AS cost_u,
    CASE WHEN order_total IS NULL OR n IS NULL OR n = 0 THEN NULL ELSE
      sign(CAST(order_total * 100 AS HUGEINT)) * sign(n)
      * ((2 * abs(CAST(order_total * 100 AS HUGEINT)) * 1000000 + abs(n)) // (2 * abs(n))) END AS total_u,
    CASE WHEN n IS NULL OR n = 0 THEN 0 ELSE
      sign(CAST(promo_order * 100 AS HUGEINT)) * sign(n)
      * ((2 * abs(CAST(promo_order * 100 AS HUGEINT)) * 1000000 + abs(n)) // (2 * abs(n))) END AS promo_u
  FROM base
)
SELECT
  order_items_id, order_id, product_id, quantity, date_load,
  CAST(shipping_cost AS DECIMAL(12,2)) AS shipping_cost_order,
  CAST(n AS BIGINT) AS order_total_quantity,
  CAST(CAST(ship_u AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) AS shipping_cost_unit,
  CAST(CAST(sign(ship_u * qh) * ((2 * abs(ship_u * qh) + 1000000) // 2000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS shipping_cost_line,
  CAST(order_cost AS DECIMAL(12,2)) AS order_cost_order,
  CAST(CAST(cost_u AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) AS order_cost_unit,
  CAST(CAST(sign(cost_u * qh) * ((2 * abs(cost_u * qh) + 1000000) // 2000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS order_cost_line,
  CAST(order_total AS DECIMAL(12,2)) AS order_total_order,
  CAST(CAST(total_u AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) AS order_total_unit,
  CAST(CAST(sign(total_u * qh) * ((2 * abs(total_u * qh) + 1000000) // 2000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS order_total_line,
  promo_order AS promo_amount_order,
  CAST(CAST(promo_u AS DECIMAL(18,0)) * 0.00000001 AS DECIMAL(18,8)) AS promo_amount_unit,
  CAST(CAST(sign(promo_u * qh) * ((2 * abs(promo_u * qh) + 1000000) // 2000000) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(12,2)) AS promo_amount_line
FROM units
