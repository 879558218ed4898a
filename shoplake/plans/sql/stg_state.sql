SELECT
  md5(coalesce(country, '_null_') || '-' || coalesce(state, '_null_')) AS state_sk,
  state AS desc_state,
  md5(coalesce(country, '_null_')) AS country_sk
FROM (SELECT DISTINCT country, state FROM raw_addresses)
