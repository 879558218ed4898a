-- uses: stg_events, dim_users, dim_products, dim_event_type
-- A surrogate key is the MD5 of its code, and NULL unless the dimension has a member with that code.
SELECT
  event_id,
  CASE WHEN user_id IN (SELECT user_id FROM dim_users) THEN md5(user_id) END AS user_sk,
  CASE WHEN product_id IN (SELECT product_id FROM dim_products) THEN md5(product_id) END AS product_sk,
  CASE WHEN event_type IN (SELECT event_type_code FROM dim_event_type) THEN md5(event_type) END AS event_type_sk,
  user_id, product_id, order_id, session_id, page_url, event_type,
  if(event_date BETWEEN DATE '2020-01-01' AND DATE '2030-12-30', event_date, NULL) AS event_date,
  event_created_at, date_load
FROM (SELECT unnest(arg_max(s, date_load)) FROM stg_events s GROUP BY event_id)
