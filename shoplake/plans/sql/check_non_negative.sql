SELECT 'raw_users' AS table_name, 'total_orders' AS column_name, CAST(count(*) FILTER (WHERE total_orders < 0) AS BIGINT) AS failures FROM raw_users
UNION ALL
SELECT 'raw_products' AS table_name, 'price' AS column_name, CAST(count(*) FILTER (WHERE price < 0) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_products' AS table_name, 'inventory' AS column_name, CAST(count(*) FILTER (WHERE inventory < 0) AS BIGINT) AS failures FROM raw_products
UNION ALL
SELECT 'raw_promos' AS table_name, 'discount' AS column_name, CAST(count(*) FILTER (WHERE discount < 0) AS BIGINT) AS failures FROM raw_promos
UNION ALL
SELECT 'raw_orders' AS table_name, 'shipping_cost' AS column_name, CAST(count(*) FILTER (WHERE shipping_cost < 0) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_cost' AS column_name, CAST(count(*) FILTER (WHERE order_cost < 0) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'order_total' AS column_name, CAST(count(*) FILTER (WHERE order_total < 0) AS BIGINT) AS failures FROM raw_orders
UNION ALL
SELECT 'raw_order_items' AS table_name, 'quantity' AS column_name, CAST(count(*) FILTER (WHERE quantity < 0) AS BIGINT) AS failures FROM raw_order_items
