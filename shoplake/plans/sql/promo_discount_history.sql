-- A version opens at a promotion's first live state and whenever a tracked column changes.
WITH states AS (
  SELECT promo_id, promo_id AS promo_desc, CAST(discount AS DECIMAL(12,2)) AS promo_value, status AS promo_status,
         _fivetran_synced AS date_load, _fivetran_synced AS t
  FROM raw_promos WHERE _fivetran_deleted IS NULL
  UNION ALL
  SELECT 'NO_PROMO', 'no promo', CAST(0 AS DECIMAL(12,2)), 'inactive', min(_fivetran_synced), min(_fivetran_synced)
  FROM raw_promos HAVING min(_fivetran_synced) IS NOT NULL
), seq AS (
  SELECT *, lag(promo_desc) OVER w AS pd, lag(promo_value) OVER w AS pv, lag(promo_status) OVER w AS ps,
         lag(t) OVER w AS pt
  FROM states WINDOW w AS (PARTITION BY promo_id ORDER BY t)
), opened AS (
  SELECT * FROM seq
  WHERE pt IS NULL OR promo_desc IS DISTINCT FROM pd OR promo_value IS DISTINCT FROM pv OR promo_status IS DISTINCT FROM ps
)
SELECT promo_id, promo_desc, promo_value, promo_status, date_load,
       md5(promo_id || '-' || CAST(epoch_us(t) AS VARCHAR)) AS scd_id,
       t AS scd_updated_at, t AS valid_from,
       lead(t) OVER (PARTITION BY promo_id ORDER BY t) AS valid_to
FROM opened
