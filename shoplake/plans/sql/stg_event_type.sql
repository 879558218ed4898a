-- uses: stg_events
SELECT md5(code) AS event_type_sk, code AS event_type_code
FROM (SELECT DISTINCT coalesce(nullif(lower(trim(event_type)), ''), 'unknown') AS code FROM stg_events)
