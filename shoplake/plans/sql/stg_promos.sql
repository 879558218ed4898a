-- Live promotion versions plus the constant no-promotion row, stamped with the run time 2026-02-01 00:00 UTC.
SELECT
  promo_id,
  promo_id AS promo_desc,
  CAST(discount AS DECIMAL(12,2)) AS promo_value,
  status AS promo_status,
  md5(coalesce(promo_id, '_null_')) AS promo_sk,
  md5(coalesce(status, '_null_')) AS promo_status_sk,
  _fivetran_synced AS date_load
FROM raw_promos
WHERE _fivetran_deleted IS NULL
UNION ALL
SELECT 'NO_PROMO', 'no promo', CAST(0 AS DECIMAL(12,2)), 'inactive', md5('NO_PROMO'), md5('inactive'),
       TIMESTAMPTZ '2026-02-01 00:00:00+00'
