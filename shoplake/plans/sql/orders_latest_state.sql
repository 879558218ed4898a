SELECT order_id, shipping_service, shipping_cost, address_id, created_at, promo_id, estimated_delivery_at, order_cost,
       user_id, order_total, delivered_at, tracking_id, status, _fivetran_synced
FROM (
  SELECT * FROM raw_orders
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _fivetran_synced DESC) = 1
)
WHERE _fivetran_deleted IS NULL
