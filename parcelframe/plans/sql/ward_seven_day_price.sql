-- Seven-day rolling rows and mean price per m2 per ward and day (DuckDB dialect).
WITH c AS (SELECT DISTINCT ad_id, area_v2, ward, list_time, category,
         ((price + 500000) // 1000000) / 1e3 AS price,
         CAST(round(TRY_CAST(CASE WHEN price_million_per_m2::VARCHAR NOT IN ('nan', '-nan') THEN price_million_per_m2 END AS DECIMAL(18,6)), 2) AS DOUBLE) AS price_million_per_m2,
         CAST(round(TRY_CAST(CASE WHEN size::VARCHAR NOT IN ('nan', '-nan') THEN size END AS DECIMAL(18,6)), 2) AS DOUBLE) AS size,
         latitude, longitude
  FROM raw_ads
  WHERE latitude::VARCHAR NOT IN ('nan', '-nan') AND longitude::VARCHAR NOT IN ('nan', '-nan')),
d AS (SELECT area_v2, ward, list_time, count(*) AS n, sum(price_million_per_m2) AS s, count(price_million_per_m2) AS cn FROM c GROUP BY ALL)
SELECT area_v2, ward, list_time, sum(n) OVER w AS rows_7d, sum(s) OVER w / sum(cn) OVER w AS avg_price_per_m2_7d
FROM d WINDOW w AS (PARTITION BY area_v2, ward ORDER BY list_time RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW)
