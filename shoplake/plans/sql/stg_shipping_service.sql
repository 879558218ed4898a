SELECT md5(code) AS shipping_service_sk, code AS shipping_service_id, code AS shipping_service_name
FROM (
  SELECT coalesce(nullif(lower(trim(shipping_service)), ''), 'unknown') AS code
  FROM raw_orders WHERE _fivetran_deleted IS NULL
  UNION
  SELECT 'unknown'
)
