-- uses: stg_promos
SELECT promo_sk, promo_id, promo_desc, promo_value, promo_status
FROM stg_promos
QUALIFY row_number() OVER (PARTITION BY promo_id ORDER BY date_load DESC) = 1
