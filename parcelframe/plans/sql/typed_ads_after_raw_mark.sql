-- Typed in-quota ads of usable pages dated after the raw table's mark (DuckDB dialect).
WITH usable AS (
  SELECT crawl_id, area_v2, page, fetched_at, payload, json_array_length(payload, '$.ads') AS n_ads, TRY_CAST(TRY_CAST(trim(json_extract_string(payload, '$.total')) AS DECIMAL(38,6)) AS BIGINT) AS total
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, area_v2, page ORDER BY fetched_at DESC, md5(payload) DESC) AS rn
        FROM ad_pages WHERE http_status = 200 AND coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)) x
  WHERE rn = 1),
w AS (SELECT u.*, least(u.total, CAST(r.quota AS BIGINT)) AS target,
             sum(n_ads) OVER (PARTITION BY u.crawl_id, u.area_v2 ORDER BY page ROWS UNBOUNDED PRECEDING) AS running_ads,
             max(CASE WHEN n_ads = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY u.crawl_id, u.area_v2 ORDER BY page ROWS UNBOUNDED PRECEDING) AS empty_seen
      FROM usable u LEFT JOIN crawl_runs r USING (crawl_id)),
kept AS (SELECT * FROM (SELECT *, max(CASE WHEN running_ads >= target THEN 1 ELSE 0 END) OVER (PARTITION BY crawl_id, area_v2 ORDER BY page
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached_before FROM w) y
         WHERE empty_seen = 0 AND coalesce(reached_before, 0) = 0),
ads AS (SELECT json_extract(payload, '$.ads[' || i || ']') AS ad
        FROM kept, range(CAST(json_array_length(payload, '$.ads') AS BIGINT)) t(i)),
typed AS (SELECT TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.ad_id')) AS DECIMAL(38,6)) AS BIGINT) AS ad_id, json_extract_string(ad, '$.list_id') AS list_id,
                 CAST(make_timestamp(TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.list_time')) AS DECIMAL(38,6)) AS BIGINT) * 1000) AS DATE) AS list_time,
                 json_extract_string(ad, '$.account_id') AS account_id, json_extract_string(ad, '$.subject') AS subject,
                 TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.category')) AS DECIMAL(38,6)) AS BIGINT) AS category, TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.area')) AS DECIMAL(38,6)) AS BIGINT) AS area, TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.region')) AS DECIMAL(38,6)) AS BIGINT) AS region,
                 TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.region_v2')) AS DECIMAL(38,6)) AS BIGINT) AS region_v2, TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.area_v2')) AS DECIMAL(38,6)) AS BIGINT) AS area_v2, TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.ward')) AS DECIMAL(38,6)) AS BIGINT) AS ward,
                 TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.price')) AS DECIMAL(38,6)) AS BIGINT) AS price,
                 CASE WHEN TRY_CAST(trim(json_extract_string(ad, '$.rooms')) AS DOUBLE)::VARCHAR NOT IN ('nan', '-nan') THEN TRY_CAST(trim(json_extract_string(ad, '$.rooms')) AS DOUBLE) END AS rooms,
                 coalesce(TRY_CAST(lower(trim(json_extract_string(ad, '$.has_video'))) AS BOOLEAN), false) AS has_video,
                 coalesce(TRY_CAST(lower(trim(json_extract_string(ad, '$.special_display'))) AS BOOLEAN), false) AS special_display
          FROM ads),
ok AS (SELECT t.* FROM typed t SEMI JOIN districts d ON d.region_v2 = t.region_v2 AND d.area_v2 = t.area_v2
       WHERE list_time IS NOT NULL AND category IS NOT NULL AND area IS NOT NULL AND region IS NOT NULL
         AND region_v2 IS NOT NULL AND area_v2 IS NOT NULL AND ward IS NOT NULL)
SELECT ad_id, list_id, list_time, account_id, subject, category, region_v2, area_v2, ward, price, rooms, has_video, special_display FROM ok
WHERE (SELECT max(list_time) FROM raw_ads) IS NULL OR list_time > (SELECT max(list_time) FROM raw_ads)
