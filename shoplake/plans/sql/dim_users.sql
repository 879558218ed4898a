-- uses: stg_users
SELECT user_sk, user_id, user_created_at, first_name, last_name, email, phone_number, address_id,
       first_name || ' ' || last_name AS user_full_name
FROM stg_users
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY date_load DESC) = 1
