-- Every raw address row, street line without its house number, hierarchy keys.
SELECT
  address_id,
  CAST(zipcode AS VARCHAR) AS zipcode,
  ltrim(address, ' 0123456789-') AS address_line,
  country,
  state,
  md5(coalesce(CAST(country AS VARCHAR), '_null_')) AS country_sk,
  md5(coalesce(CAST(country AS VARCHAR), '_null_') || '-' || coalesce(CAST(state AS VARCHAR), '_null_')) AS state_sk,
  md5(coalesce(CAST(country AS VARCHAR), '_null_') || '-' || coalesce(CAST(state AS VARCHAR), '_null_') || '-'
      || coalesce(CAST(zipcode AS VARCHAR), '_null_')) AS zipcode_sk,
  _fivetran_synced AS date_load
FROM raw_addresses
