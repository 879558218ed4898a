SELECT
  md5(coalesce(order_id, '_null_') || '-' || coalesce(product_id, '_null_')) AS order_items_id,
  order_id,
  product_id,
  CAST(quantity AS INTEGER) AS quantity,
  _fivetran_synced AS date_load
FROM raw_order_items
