WITH span AS (SELECT unnest(generate_series(min(list_time), max(list_time), INTERVAL 1 DAY))::DATE AS day FROM raw_ads),
missing AS (SELECT region_v2, area_v2, day FROM districts, span
            EXCEPT SELECT region_v2, area_v2, list_time FROM raw_ads),
runs AS (SELECT region_v2, area_v2, min(day) AS gap_start, max(day) AS gap_end, count(*) AS days
         FROM (SELECT *, day - CAST(row_number() OVER (PARTITION BY region_v2, area_v2 ORDER BY day) AS INT) AS run FROM missing)
         GROUP BY region_v2, area_v2, run),
page_ads AS (SELECT unnest(CAST(json_extract(TRY_CAST(payload AS JSON), '$.ads') AS JSON[])) AS ad
             FROM ad_pages WHERE http_status = 200 AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY'),
landed AS (SELECT trunc(TRY_CAST(ad->>'ad_id' AS DOUBLE)) AS ad_id, trunc(TRY_CAST(ad->>'region_v2' AS DOUBLE)) AS region_v2,
                  trunc(TRY_CAST(ad->>'area_v2' AS DOUBLE)) AS area_v2,
                  CAST(epoch_ms(CAST(trunc(TRY_CAST(ad->>'list_time' AS DOUBLE)) AS BIGINT)) AS DATE) AS day FROM page_ads)
SELECT r.*, (SELECT count(DISTINCT ad_id) FROM landed l
             WHERE l.region_v2 = r.region_v2 AND l.area_v2 = r.area_v2 AND l.day BETWEEN r.gap_start AND r.gap_end) AS landed_ads
FROM runs r
