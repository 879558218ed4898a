SELECT 'raw_addresses' AS table_name, CAST(address_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM raw_addresses WHERE address_id IS NOT NULL GROUP BY address_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_users' AS table_name, CAST(user_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM raw_users WHERE user_id IS NOT NULL GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_products' AS table_name, CAST(product_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM raw_products WHERE product_id IS NOT NULL GROUP BY product_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_promos' AS table_name, CAST(promo_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM raw_promos WHERE promo_id IS NOT NULL GROUP BY promo_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_orders' AS table_name, CAST(order_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM raw_orders WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) > 1
UNION ALL
SELECT 'raw_events' AS table_name, CAST(event_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS occurrences FROM raw_events WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) > 1
