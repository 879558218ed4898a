-- uses: stg_addresses
SELECT md5(coalesce(address_id, '_null_')) AS address_sk, address_id, address_line, zipcode, state, country
FROM stg_addresses
QUALIFY row_number() OVER (PARTITION BY address_id ORDER BY date_load DESC) = 1
