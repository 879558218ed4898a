-- uses: stg_products
SELECT product_sk, product_id, product_name, product_price, is_in_stock
FROM stg_products
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY date_load DESC) = 1
