-- Distinct ads and mean price per m2 per 0.01-degree cell and category (DuckDB dialect).
WITH c AS (SELECT DISTINCT ad_id, area_v2, ward, list_time, category,
         ((price + 500000) // 1000000) / 1e3 AS price,
         CAST(round(TRY_CAST(CASE WHEN price_million_per_m2::VARCHAR NOT IN ('nan', '-nan') THEN price_million_per_m2 END AS DECIMAL(18,6)), 2) AS DOUBLE) AS price_million_per_m2,
         CAST(round(TRY_CAST(CASE WHEN size::VARCHAR NOT IN ('nan', '-nan') THEN size END AS DECIMAL(18,6)), 2) AS DOUBLE) AS size,
         latitude, longitude
  FROM raw_ads
  WHERE latitude::VARCHAR NOT IN ('nan', '-nan') AND longitude::VARCHAR NOT IN ('nan', '-nan'))
SELECT CAST(floor(latitude * 100) AS BIGINT) AS cell_lat, CAST(floor(longitude * 100) AS BIGINT) AS cell_lon, category,
       count(DISTINCT ad_id) AS ads, avg(price_million_per_m2) AS mean_price_per_m2
FROM c GROUP BY ALL
