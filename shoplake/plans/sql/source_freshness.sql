-- Run time 2026-02-01 00:00 UTC; error above 400 days is tested before warn above 500.
SELECT table_name, max_synced,
  (epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(max_synced)) / 86400000000.0 AS age_days,
  CASE WHEN max_synced IS NULL THEN 'error'
       WHEN (epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(max_synced)) / 86400000000.0 > 400 THEN 'error'
       WHEN (epoch_us(TIMESTAMPTZ '2026-02-01 00:00:00+00') - epoch_us(max_synced)) / 86400000000.0 > 500 THEN 'warn'
       ELSE 'pass' END AS status
FROM (
  SELECT 'raw_addresses' AS table_name, max(_fivetran_synced) AS max_synced FROM raw_addresses
UNION ALL
  SELECT 'raw_users' AS table_name, max(_fivetran_synced) AS max_synced FROM raw_users
UNION ALL
  SELECT 'raw_products' AS table_name, max(_fivetran_synced) AS max_synced FROM raw_products
UNION ALL
  SELECT 'raw_promos' AS table_name, max(_fivetran_synced) AS max_synced FROM raw_promos
UNION ALL
  SELECT 'raw_orders' AS table_name, max(_fivetran_synced) AS max_synced FROM raw_orders
UNION ALL
  SELECT 'raw_order_items' AS table_name, max(_fivetran_synced) AS max_synced FROM raw_order_items
UNION ALL
  SELECT 'raw_events' AS table_name, max(_fivetran_synced) AS max_synced FROM raw_events
)
