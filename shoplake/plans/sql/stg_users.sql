SELECT
  user_id, first_name, last_name, email, phone_number, address_id,
  CAST(total_orders AS DECIMAL(12,0)) AS total_orders,
  created_at AS user_created_at,
  updated_at AS user_updated_at,
  _fivetran_synced AS date_load,
  md5(coalesce(user_id, '_null_')) AS user_sk
FROM raw_users
WHERE _fivetran_deleted IS NULL
