SELECT
  md5(coalesce(product_id, '_null_')) AS product_sk,
  product_id,
  name AS product_name,
  CAST(price AS DECIMAL(12,2)) AS product_price,
  CAST(inventory AS DECIMAL(12,0)) AS inventory,
  CASE WHEN inventory > 0 THEN 'Yes' ELSE 'No' END AS is_in_stock,
  _fivetran_synced AS date_load
FROM raw_products
WHERE _fivetran_deleted IS NULL
