SELECT
  md5(coalesce(country, '_null_') || '-' || coalesce(state, '_null_') || '-' || coalesce(zipcode, '_null_')) AS zipcode_sk,
  zipcode AS desc_zipcode,
  md5(coalesce(country, '_null_') || '-' || coalesce(state, '_null_')) AS state_sk,
  md5(coalesce(country, '_null_')) AS country_sk
FROM (SELECT DISTINCT CAST(zipcode AS VARCHAR) AS zipcode, country, state FROM raw_addresses)
