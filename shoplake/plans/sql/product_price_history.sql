-- Every distinct (product, load time) is a version; it ends at the product's next load time.
SELECT product_id, price, name, inventory, _fivetran_deleted, _fivetran_synced,
       md5(product_id || '-' || CAST(epoch_us(_fivetran_synced) AS VARCHAR)) AS scd_id,
       _fivetran_synced AS scd_updated_at,
       _fivetran_synced AS valid_from,
       lead(_fivetran_synced) OVER (PARTITION BY product_id ORDER BY _fivetran_synced) AS valid_to
FROM (SELECT DISTINCT * FROM raw_products)
