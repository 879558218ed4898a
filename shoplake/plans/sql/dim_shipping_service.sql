-- uses: stg_shipping_service
SELECT shipping_service_sk, shipping_service_id, shipping_service_name FROM stg_shipping_service
