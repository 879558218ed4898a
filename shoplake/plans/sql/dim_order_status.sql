-- uses: stg_order_status
SELECT order_status_sk, order_status_code, order_status_desc FROM stg_order_status
