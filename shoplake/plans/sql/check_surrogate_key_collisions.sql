SELECT 'state_sk' AS key_name, k AS key_value, CAST(count(*) AS BIGINT) AS tuples
FROM (SELECT DISTINCT country, state, md5(coalesce(country, '_null_') || '-' || coalesce(state, '_null_')) AS k FROM raw_addresses)
GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'zipcode_sk', k, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT country, state, zipcode,
        md5(coalesce(country, '_null_') || '-' || coalesce(state, '_null_') || '-' || coalesce(zipcode, '_null_')) AS k
      FROM raw_addresses)
GROUP BY k HAVING count(*) > 1
UNION ALL
SELECT 'order_items_id', k, CAST(count(*) AS BIGINT)
FROM (SELECT DISTINCT order_id, product_id, md5(coalesce(order_id, '_null_') || '-' || coalesce(product_id, '_null_')) AS k
      FROM raw_order_items)
GROUP BY k HAVING count(*) > 1
