SELECT
  event_id, user_id, product_id, order_id, session_id,
  created_at AS event_created_at,
  CAST(timezone('UTC', created_at) AS DATE) AS event_date,
  nullif(trim(page_url), '') AS page_url,
  event_type,
  md5(coalesce(event_type, '_null_')) AS event_type_sk,
  _fivetran_deleted AS date_deleted,
  _fivetran_synced AS date_load
FROM raw_events
