-- One current row per ad from served rows and all cleaned raw rows (DuckDB dialect).
WITH cand AS (SELECT *, 0 AS is_raw FROM house_served UNION ALL SELECT *, 1 AS is_raw FROM (SELECT ad_id, region_v2, area_v2, ward, list_time, category,
       ((price + 500000) // 1000000) / 1e3 AS price,
       CAST(round(TRY_CAST(CASE WHEN price_million_per_m2::VARCHAR NOT IN ('nan', '-nan') THEN price_million_per_m2 END AS DECIMAL(18,6)), 2) AS DOUBLE) AS price_million_per_m2,
       CAST(round(TRY_CAST(CASE WHEN size::VARCHAR NOT IN ('nan', '-nan') THEN size END AS DECIMAL(18,6)), 2) AS DOUBLE) AS size,
       latitude, longitude,
       CASE WHEN NOT coalesce(rooms::VARCHAR NOT IN ('nan', '-nan'), false) AND category IN (1030, 1040) THEN 0.0
            WHEN rooms::VARCHAR NOT IN ('nan', '-nan') THEN rooms END AS rooms,
       'NhaTot' AS sources
FROM raw_ads
WHERE latitude::VARCHAR NOT IN ('nan', '-nan') AND longitude::VARCHAR NOT IN ('nan', '-nan')) c),
r AS (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY list_time DESC, is_raw DESC, price DESC NULLS LAST,
        price_million_per_m2 DESC NULLS LAST, size DESC NULLS LAST,
        region_v2 DESC NULLS LAST, area_v2 DESC NULLS LAST, ward DESC NULLS LAST, category DESC NULLS LAST,
        latitude DESC NULLS LAST, longitude DESC NULLS LAST, rooms DESC NULLS LAST) AS rn FROM cand WHERE ad_id IS NOT NULL)
SELECT ad_id, region_v2, area_v2, ward, list_time, category, price, price_million_per_m2, size, latitude, longitude, rooms, sources
FROM r WHERE rn = 1
