-- uses: stg_events, stg_products
SELECT 'raw_orders' AS table_name, 'status' AS column_name, status AS value, CAST(count(*) AS BIGINT) AS occurrences
FROM raw_orders WHERE status IS NOT NULL AND status NOT IN ('preparing', 'shipped', 'delivered') GROUP BY status
UNION ALL
SELECT 'stg_events', 'date_deleted', lower(CAST(date_deleted AS VARCHAR)), CAST(count(*) AS BIGINT)
FROM stg_events WHERE date_deleted IS NOT NULL AND date_deleted NOT IN (true, false) GROUP BY date_deleted
UNION ALL
SELECT 'stg_products', 'is_in_stock', is_in_stock, CAST(count(*) AS BIGINT)
FROM stg_products WHERE is_in_stock IS NOT NULL AND is_in_stock NOT IN ('No', 'Yes') GROUP BY is_in_stock
