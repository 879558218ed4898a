-- uses: stg_orders
SELECT md5(code) AS order_status_sk, code AS order_status_code, code AS order_status_desc
FROM (SELECT DISTINCT coalesce(nullif(lower(trim(status)), ''), 'unknown') AS code FROM stg_orders)
