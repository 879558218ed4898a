-- uses: stg_orders
SELECT order_id, order_created_at, estimated_delivery_at, delivered_at, status
FROM stg_orders
WHERE (estimated_delivery_at IS NOT NULL AND estimated_delivery_at < order_created_at)
   OR (delivered_at IS NOT NULL AND delivered_at < order_created_at)
