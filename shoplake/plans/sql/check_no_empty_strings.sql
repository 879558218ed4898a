SELECT 'raw_addresses' AS table_name, 'address_id' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(address_id AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_addresses
UNION ALL
SELECT 'raw_addresses' AS table_name, 'zipcode' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(zipcode AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_addresses
UNION ALL
SELECT 'raw_addresses' AS table_name, 'address' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(address AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_addresses
UNION ALL
SELECT 'raw_addresses' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(state AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_addresses
UNION ALL
SELECT 'raw_users' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(user_id AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_users
UNION ALL
SELECT 'raw_users' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(email AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_users
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(product_id AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(name AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_promos' AS table_name, 'promo_id' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(promo_id AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_promos
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(order_id AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'address_id' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(address_id AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(user_id AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(status AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(order_id AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(product_id AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_order_items
UNION ALL
SELECT 'raw_events' AS table_name, 'event_id' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(event_id AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'page_url' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(page_url AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'event_type' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(event_type AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE trim(coalesce(CAST(user_id AS VARCHAR), '')) = '') AS BIGINT) AS failures FROM raw_events
