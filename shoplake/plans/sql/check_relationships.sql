-- uses: stg_addresses, stg_country, stg_event_type, stg_events, stg_order_items, stg_order_status, stg_orders, stg_products, stg_promo_status, stg_promos, stg_shipping_service, stg_state, stg_users, stg_zipcode, dim_addresses, dim_event_type, dim_order_status, dim_products, dim_promos, dim_shipping_service, dim_users, fact_events, fact_order_items
SELECT 'stg_addresses' AS child_table, 'country_sk' AS child_column, 'stg_country' AS parent_table, 'country_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_addresses ch WHERE ch.country_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_country pa WHERE pa.country_sk = ch.country_sk)
UNION ALL
SELECT 'stg_addresses' AS child_table, 'state_sk' AS child_column, 'stg_state' AS parent_table, 'state_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_addresses ch WHERE ch.state_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_state pa WHERE pa.state_sk = ch.state_sk)
UNION ALL
SELECT 'stg_addresses' AS child_table, 'zipcode_sk' AS child_column, 'stg_zipcode' AS parent_table, 'zipcode_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_addresses ch WHERE ch.zipcode_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_zipcode pa WHERE pa.zipcode_sk = ch.zipcode_sk)
UNION ALL
SELECT 'stg_events' AS child_table, 'user_id' AS child_column, 'stg_users' AS parent_table, 'user_id' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_events ch WHERE ch.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_users pa WHERE pa.user_id = ch.user_id)
UNION ALL
SELECT 'stg_events' AS child_table, 'product_id' AS child_column, 'stg_products' AS parent_table, 'product_id' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_events ch WHERE ch.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products pa WHERE pa.product_id = ch.product_id)
UNION ALL
SELECT 'stg_events' AS child_table, 'order_id' AS child_column, 'stg_orders' AS parent_table, 'order_id' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_events ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders pa WHERE pa.order_id = ch.order_id)
UNION ALL
SELECT 'stg_events' AS child_table, 'event_type_sk' AS child_column, 'stg_event_type' AS parent_table, 'event_type_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_events ch WHERE ch.event_type_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_event_type pa WHERE pa.event_type_sk = ch.event_type_sk)
UNION ALL
SELECT 'stg_order_items' AS child_table, 'order_id' AS child_column, 'stg_orders' AS parent_table, 'order_id' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_order_items ch WHERE ch.order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_orders pa WHERE pa.order_id = ch.order_id)
UNION ALL
SELECT 'stg_order_items' AS child_table, 'product_id' AS child_column, 'stg_products' AS parent_table, 'product_id' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_order_items ch WHERE ch.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_products pa WHERE pa.product_id = ch.product_id)
UNION ALL
SELECT 'stg_orders' AS child_table, 'shipping_service_id' AS child_column, 'stg_shipping_service' AS parent_table, 'shipping_service_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_orders ch WHERE ch.shipping_service_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_shipping_service pa WHERE pa.shipping_service_sk = ch.shipping_service_id)
UNION ALL
SELECT 'stg_orders' AS child_table, 'address_id' AS child_column, 'stg_addresses' AS parent_table, 'address_id' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_orders ch WHERE ch.address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_addresses pa WHERE pa.address_id = ch.address_id)
UNION ALL
SELECT 'stg_orders' AS child_table, 'promo_id' AS child_column, 'stg_promos' AS parent_table, 'promo_id' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_orders ch WHERE ch.promo_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_promos pa WHERE pa.promo_id = ch.promo_id)
UNION ALL
SELECT 'stg_orders' AS child_table, 'user_id' AS child_column, 'stg_users' AS parent_table, 'user_id' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_orders ch WHERE ch.user_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_users pa WHERE pa.user_id = ch.user_id)
UNION ALL
SELECT 'stg_orders' AS child_table, 'order_status_id' AS child_column, 'stg_order_status' AS parent_table, 'order_status_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_orders ch WHERE ch.order_status_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_order_status pa WHERE pa.order_status_sk = ch.order_status_id)
UNION ALL
SELECT 'stg_promos' AS child_table, 'promo_status_sk' AS child_column, 'stg_promo_status' AS parent_table, 'promo_status_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_promos ch WHERE ch.promo_status_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_promo_status pa WHERE pa.promo_status_sk = ch.promo_status_sk)
UNION ALL
SELECT 'stg_state' AS child_table, 'country_sk' AS child_column, 'stg_country' AS parent_table, 'country_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_state ch WHERE ch.country_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_country pa WHERE pa.country_sk = ch.country_sk)
UNION ALL
SELECT 'stg_users' AS child_table, 'address_id' AS child_column, 'stg_addresses' AS parent_table, 'address_id' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_users ch WHERE ch.address_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_addresses pa WHERE pa.address_id = ch.address_id)
UNION ALL
SELECT 'stg_zipcode' AS child_table, 'state_sk' AS child_column, 'stg_state' AS parent_table, 'state_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_zipcode ch WHERE ch.state_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_state pa WHERE pa.state_sk = ch.state_sk)
UNION ALL
SELECT 'stg_zipcode' AS child_table, 'country_sk' AS child_column, 'stg_country' AS parent_table, 'country_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM stg_zipcode ch WHERE ch.country_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_country pa WHERE pa.country_sk = ch.country_sk)
UNION ALL
SELECT 'fact_events' AS child_table, 'user_sk' AS child_column, 'dim_users' AS parent_table, 'user_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM fact_events ch WHERE ch.user_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_users pa WHERE pa.user_sk = ch.user_sk)
UNION ALL
SELECT 'fact_events' AS child_table, 'product_sk' AS child_column, 'dim_products' AS parent_table, 'product_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM fact_events ch WHERE ch.product_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products pa WHERE pa.product_sk = ch.product_sk)
UNION ALL
SELECT 'fact_events' AS child_table, 'event_type_sk' AS child_column, 'dim_event_type' AS parent_table, 'event_type_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM fact_events ch WHERE ch.event_type_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_event_type pa WHERE pa.event_type_sk = ch.event_type_sk)
UNION ALL
SELECT 'fact_order_items' AS child_table, 'user_sk' AS child_column, 'dim_users' AS parent_table, 'user_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM fact_order_items ch WHERE ch.user_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_users pa WHERE pa.user_sk = ch.user_sk)
UNION ALL
SELECT 'fact_order_items' AS child_table, 'product_sk' AS child_column, 'dim_products' AS parent_table, 'product_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM fact_order_items ch WHERE ch.product_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_products pa WHERE pa.product_sk = ch.product_sk)
UNION ALL
SELECT 'fact_order_items' AS child_table, 'promo_sk' AS child_column, 'dim_promos' AS parent_table, 'promo_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM fact_order_items ch WHERE ch.promo_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_promos pa WHERE pa.promo_sk = ch.promo_sk)
UNION ALL
SELECT 'fact_order_items' AS child_table, 'order_status_sk' AS child_column, 'dim_order_status' AS parent_table, 'order_status_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM fact_order_items ch WHERE ch.order_status_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_order_status pa WHERE pa.order_status_sk = ch.order_status_sk)
UNION ALL
SELECT 'fact_order_items' AS child_table, 'address_sk' AS child_column, 'dim_addresses' AS parent_table, 'address_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM fact_order_items ch WHERE ch.address_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_addresses pa WHERE pa.address_sk = ch.address_sk)
UNION ALL
SELECT 'fact_order_items' AS child_table, 'shipping_service_sk' AS child_column, 'dim_shipping_service' AS parent_table, 'shipping_service_sk' AS parent_column, CAST(count(*) AS BIGINT) AS failures
FROM fact_order_items ch WHERE ch.shipping_service_sk IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_shipping_service pa WHERE pa.shipping_service_sk = ch.shipping_service_sk)
