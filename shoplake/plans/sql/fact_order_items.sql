-- uses: int_order_items_promos, stg_orders, dim_users, dim_products, dim_promos, dim_order_status, dim_addresses, dim_shipping_service
-- A surrogate key is the MD5 of its code, and NULL unless the dimension has a member with that code.
WITH latest AS (
  SELECT order_id AS key, arg_max(s, date_load) AS header FROM stg_orders s GROUP BY order_id
), lines AS (
  SELECT l.*, header, CAST(timezone('UTC', header.order_created_at) AS DATE) AS created_day,
         list_transform([order_cost_unit, order_total_unit], lambda unit: CAST(CAST(unit AS DECIMAL(38,8)) * 100000000 AS HUGEINT) * CAST(quantity AS HUGEINT)) AS exact
  FROM int_order_items_promos l LEFT JOIN latest ON key = l.order_id
), rounded AS (
  SELECT *, list_transform(exact, lambda x: CAST(CAST(sign(x) * ((2 * abs(x) + 10000) // 20000) AS DECIMAL(18,0)) * 0.0001 AS DECIMAL(16,4))) AS amounts FROM lines
)
SELECT
  order_items_id,
  CASE WHEN header.user_id IN (SELECT user_id FROM dim_users) THEN md5(header.user_id) END AS user_sk,
  CASE WHEN product_id IN (SELECT product_id FROM dim_products) THEN md5(product_id) END AS product_sk,
  CASE WHEN header.promo_id IN (SELECT promo_id FROM dim_promos) THEN md5(header.promo_id) END AS promo_sk,
  CASE WHEN header.status IN (SELECT order_status_code FROM dim_order_status) THEN md5(header.status) END AS order_status_sk,
  CASE WHEN header.address_id IN (SELECT address_id FROM dim_addresses) THEN md5(header.address_id) END AS address_sk,
  CASE WHEN header.shipping_service_id IN (SELECT shipping_service_sk FROM dim_shipping_service) THEN header.shipping_service_id END AS shipping_service_sk,
  if(created_day BETWEEN DATE '2020-01-01' AND DATE '2030-12-30', created_day, NULL) AS order_date,
  header.order_id AS order_id, quantity, order_total_quantity, shipping_cost_order, shipping_cost_line, promo_amount_line,
  amounts[1] AS order_cost_line, amounts[2] AS order_total_line,
  header.order_created_at AS order_created_at, header.estimated_delivery_at AS estimated_delivery_at,
  header.delivered_at AS delivered_at, header.tracking_id AS tracking_id, date_load
FROM rounded
