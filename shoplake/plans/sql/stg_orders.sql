SELECT
  order_id,
  coalesce(nullif(lower(trim(shipping_service)), ''), 'unknown') AS shipping_service_code,
  md5(coalesce(nullif(lower(trim(shipping_service)), ''), 'unknown')) AS shipping_service_id,
  CAST(shipping_cost AS DECIMAL(12,2)) AS shipping_cost,
  address_id,
  created_at AS order_created_at,
  coalesce(promo_id, 'NO_PROMO') AS promo_id,
  estimated_delivery_at,
  CAST(order_cost AS DECIMAL(12,2)) AS order_cost,
  user_id,
  CAST(order_total AS DECIMAL(12,2)) AS order_total,
  delivered_at,
  tracking_id,
  status,
  md5(coalesce(status, '_null_')) AS order_status_id,
  _fivetran_synced AS date_load
FROM raw_orders
