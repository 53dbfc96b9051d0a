-- Daily summary of cleaned raw rows over every day (DuckDB dialect).
SELECT region_v2, area_v2, ward, list_time, category,
  CASE WHEN count(price) = count(*) THEN sign(sum(round(price*1000))) * ((2*abs(sum(CAST(round(price*1000) AS BIGINT))) + 10*count(price)) // (20*count(price))) / 1e2 END AS average_price,
  CASE WHEN count(price_million_per_m2) = count(*) THEN sign(sum(round(price_million_per_m2*100))) * ((2*abs(sum(CAST(round(price_million_per_m2*100) AS BIGINT))) + count(price_million_per_m2)) // (2*count(price_million_per_m2))) / 1e2 END AS average_price_per_m2,
  CASE WHEN count(size) = count(*) THEN sign(sum(round(size*100))) * ((2*abs(sum(CAST(round(size*100) AS BIGINT))) + count(size)) // (2*count(size))) / 1e2 END AS average_size,
  count(ad_id) AS number_list
FROM (SELECT ad_id, region_v2, area_v2, ward, list_time, category,
       ((price + 500000) // 1000000) / 1e3 AS price,
       CAST(round(TRY_CAST(CASE WHEN price_million_per_m2::VARCHAR NOT IN ('nan', '-nan') THEN price_million_per_m2 END AS DECIMAL(18,6)), 2) AS DOUBLE) AS price_million_per_m2,
       CAST(round(TRY_CAST(CASE WHEN size::VARCHAR NOT IN ('nan', '-nan') THEN size END AS DECIMAL(18,6)), 2) AS DOUBLE) AS size,
       latitude, longitude,
       CASE WHEN NOT coalesce(rooms::VARCHAR NOT IN ('nan', '-nan'), false) AND category IN (1030, 1040) THEN 0.0
            WHEN rooms::VARCHAR NOT IN ('nan', '-nan') THEN rooms END AS rooms,
       'NhaTot' AS sources
FROM raw_ads
WHERE latitude::VARCHAR NOT IN ('nan', '-nan') AND longitude::VARCHAR NOT IN ('nan', '-nan')) c
GROUP BY region_v2, area_v2, ward, list_time, category
