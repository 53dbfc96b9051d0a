-- Cleaned raw rows on or after the serving mark (DuckDB dialect).
SELECT ad_id, region_v2, area_v2, ward, list_time, category,
       ((price + 500000) // 1000000) / 1e3 AS price,
       CAST(round(TRY_CAST(CASE WHEN price_million_per_m2::VARCHAR NOT IN ('nan', '-nan') THEN price_million_per_m2 END AS DECIMAL(18,6)), 2) AS DOUBLE) AS price_million_per_m2,
       CAST(round(TRY_CAST(CASE WHEN size::VARCHAR NOT IN ('nan', '-nan') THEN size END AS DECIMAL(18,6)), 2) AS DOUBLE) AS size,
       latitude, longitude,
       CASE WHEN NOT coalesce(rooms::VARCHAR NOT IN ('nan', '-nan'), false) AND category IN (1030, 1040) THEN 0.0
            WHEN rooms::VARCHAR NOT IN ('nan', '-nan') THEN rooms END AS rooms,
       'NhaTot' AS sources
FROM raw_ads
WHERE latitude::VARCHAR NOT IN ('nan', '-nan') AND longitude::VARCHAR NOT IN ('nan', '-nan')
  AND ((SELECT max(list_time) FROM summary_log) IS NULL OR list_time >= (SELECT max(list_time) FROM summary_log))
