-- uses: stg_promos
SELECT md5(promo_status) AS promo_status_sk, promo_status AS promo_status_code
FROM (SELECT DISTINCT promo_status FROM stg_promos WHERE promo_status IS NOT NULL)
