SELECT md5(coalesce(country, '_null_')) AS country_sk, country AS desc_country
FROM (SELECT DISTINCT country FROM raw_addresses)
