SELECT 'raw_addresses' AS table_name, 'address_id' AS column_name, CAST(count(*) FILTER (WHERE address_id IS NULL) AS BIGINT) AS failures FROM raw_addresses
UNION ALL
SELECT 'raw_addresses' AS table_name, 'zipcode' AS column_name, CAST(count(*) FILTER (WHERE zipcode IS NULL) AS BIGINT) AS failures FROM raw_addresses
UNION ALL
SELECT 'raw_addresses' AS table_name, 'address' AS column_name, CAST(count(*) FILTER (WHERE address IS NULL) AS BIGINT) AS failures FROM raw_addresses
UNION ALL
SELECT 'raw_addresses' AS table_name, 'state' AS column_name, CAST(count(*) FILTER (WHERE state IS NULL) AS BIGINT) AS failures FROM raw_addresses
UNION ALL
SELECT 'raw_addresses' AS table_name, '_fivetran_synced' AS column_name, CAST(count(*) FILTER (WHERE _fivetran_synced IS NULL) AS BIGINT) AS failures FROM raw_addresses
UNION ALL
SELECT 'raw_users' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS failures FROM raw_users
UNION ALL
SELECT 'raw_users' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS failures FROM raw_users
UNION ALL
SELECT 'raw_users' AS table_name, 'email' AS column_name, CAST(count(*) FILTER (WHERE email IS NULL) AS BIGINT) AS failures FROM raw_users
UNION ALL
SELECT 'raw_users' AS table_name, '_fivetran_synced' AS column_name, CAST(count(*) FILTER (WHERE _fivetran_synced IS NULL) AS BIGINT) AS failures FROM raw_users
UNION ALL
SELECT 'raw_products' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'price' AS column_name, CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'name' AS column_name, CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'inventory' AS column_name, CAST(count(*) FILTER (WHERE inventory IS NULL) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, '_fivetran_synced' AS column_name, CAST(count(*) FILTER (WHERE _fivetran_synced IS NULL) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_promos' AS table_name, 'promo_id' AS column_name, CAST(count(*) FILTER (WHERE promo_id IS NULL) AS BIGINT) AS failures FROM raw_promos
UNION ALL
SELECT 'raw_promos' AS table_name, 'discount' AS column_name, CAST(count(*) FILTER (WHERE discount IS NULL) AS BIGINT) AS failures FROM raw_promos
UNION ALL
SELECT 'raw_promos' AS table_name, '_fivetran_synced' AS column_name, CAST(count(*) FILTER (WHERE _fivetran_synced IS NULL) AS BIGINT) AS failures FROM raw_promos
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'shipping_cost' AS column_name, CAST(count(*) FILTER (WHERE shipping_cost IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'address_id' AS column_name, CAST(count(*) FILTER (WHERE address_id IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_cost' AS column_name, CAST(count(*) FILTER (WHERE order_cost IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_total' AS column_name, CAST(count(*) FILTER (WHERE order_total IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'status' AS column_name, CAST(count(*) FILTER (WHERE status IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, '_fivetran_synced' AS column_name, CAST(count(*) FILTER (WHERE _fivetran_synced IS NULL) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, 'order_id' AS column_name, CAST(count(*) FILTER (WHERE order_id IS NULL) AS BIGINT) AS failures FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'product_id' AS column_name, CAST(count(*) FILTER (WHERE product_id IS NULL) AS BIGINT) AS failures FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity IS NULL) AS BIGINT) AS failures FROM raw_order_items
UNION ALL
SELECT 'raw_order_items' AS table_name, '_fivetran_synced' AS column_name, CAST(count(*) FILTER (WHERE _fivetran_synced IS NULL) AS BIGINT) AS failures FROM raw_order_items
UNION ALL
SELECT 'raw_events' AS table_name, 'event_id' AS column_name, CAST(count(*) FILTER (WHERE event_id IS NULL) AS BIGINT) AS failures FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'page_url' AS column_name, CAST(count(*) FILTER (WHERE page_url IS NULL) AS BIGINT) AS failures FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'event_type' AS column_name, CAST(count(*) FILTER (WHERE event_type IS NULL) AS BIGINT) AS failures FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'user_id' AS column_name, CAST(count(*) FILTER (WHERE user_id IS NULL) AS BIGINT) AS failures FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, 'created_at' AS column_name, CAST(count(*) FILTER (WHERE created_at IS NULL) AS BIGINT) AS failures FROM raw_events
UNION ALL
SELECT 'raw_events' AS table_name, '_fivetran_synced' AS column_name, CAST(count(*) FILTER (WHERE _fivetran_synced IS NULL) AS BIGINT) AS failures FROM raw_events
