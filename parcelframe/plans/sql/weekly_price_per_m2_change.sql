-- Weekly mean price per m2 per district and category with the change from the prior week (DuckDB dialect).
WITH c AS (SELECT DISTINCT ad_id, area_v2, ward, list_time, category,
         ((price + 500000) // 1000000) / 1e3 AS price,
         CAST(round(TRY_CAST(CASE WHEN price_million_per_m2::VARCHAR NOT IN ('nan', '-nan') THEN price_million_per_m2 END AS DECIMAL(18,6)), 2) AS DOUBLE) AS price_million_per_m2,
         CAST(round(TRY_CAST(CASE WHEN size::VARCHAR NOT IN ('nan', '-nan') THEN size END AS DECIMAL(18,6)), 2) AS DOUBLE) AS size,
         latitude, longitude
  FROM raw_ads
  WHERE latitude::VARCHAR NOT IN ('nan', '-nan') AND longitude::VARCHAR NOT IN ('nan', '-nan')),
wk AS (SELECT area_v2, category, CAST(date_trunc('week', list_time) AS DATE) AS week_start,
              count(DISTINCT ad_id) AS ads, avg(price_million_per_m2) AS mean_price_per_m2 FROM c GROUP BY ALL),
p AS (SELECT *, last_value(mean_price_per_m2 IGNORE NULLS) OVER (PARTITION BY area_v2, category ORDER BY week_start
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM wk)
SELECT area_v2, category, week_start, ads, mean_price_per_m2, 100.0 * (mean_price_per_m2 - prior) / prior AS change_pct FROM p
