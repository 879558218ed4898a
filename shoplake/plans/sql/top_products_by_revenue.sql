-- uses: mart_product_conversion
SELECT rank_by_revenue, product_sk, product_id, product_name, purchase_revenue, purchase_quantity
FROM mart_product_conversion WHERE rank_by_revenue <= 10
