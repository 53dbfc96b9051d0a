-- District, day and category means over cleaned distinct rows, skipping missing values (DuckDB dialect).
WITH c AS (SELECT DISTINCT ad_id, area_v2, ward, list_time, category,
         ((price + 500000) // 1000000) / 1e3 AS price,
         CAST(round(TRY_CAST(CASE WHEN price_million_per_m2::VARCHAR NOT IN ('nan', '-nan') THEN price_million_per_m2 END AS DECIMAL(18,6)), 2) AS DOUBLE) AS price_million_per_m2,
         CAST(round(TRY_CAST(CASE WHEN size::VARCHAR NOT IN ('nan', '-nan') THEN size END AS DECIMAL(18,6)), 2) AS DOUBLE) AS size,
         latitude, longitude
  FROM raw_ads
  WHERE latitude::VARCHAR NOT IN ('nan', '-nan') AND longitude::VARCHAR NOT IN ('nan', '-nan'))
SELECT area_v2, list_time, category, count(DISTINCT ad_id) AS ads,
       CASE WHEN count(price) > 0 THEN sign(sum(CAST(round(price * 1000) AS BIGINT))) * ((2 * abs(sum(CAST(round(price * 1000) AS BIGINT))) + 10 * count(price)) // (20 * count(price))) / 1e2 END AS average_price,
       CASE WHEN count(price_million_per_m2) > 0 THEN sign(sum(CAST(round(price_million_per_m2 * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(price_million_per_m2 * 100) AS BIGINT))) + 1 * count(price_million_per_m2)) // (2 * count(price_million_per_m2))) / 1e2 END AS average_price_per_m2,
       CASE WHEN count(size) > 0 THEN sign(sum(CAST(round(size * 100) AS BIGINT))) * ((2 * abs(sum(CAST(round(size * 100) AS BIGINT))) + 1 * count(size)) // (2 * count(size))) / 1e2 END AS average_size
FROM c GROUP BY area_v2, list_time, category
