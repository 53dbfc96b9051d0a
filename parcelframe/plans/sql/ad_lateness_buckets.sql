-- Ads per requested district and lateness bucket (DuckDB dialect).
WITH usable AS (
  SELECT crawl_id, area_v2, page, fetched_at, payload
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, area_v2, page ORDER BY fetched_at DESC, md5(payload) DESC) AS rn
        FROM ad_pages WHERE http_status = 200 AND coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)) x
  WHERE rn = 1),
a AS (SELECT area_v2, fetched_at, CAST(i AS INTEGER) AS position, json_extract(payload, '$.ads[' || i || ']') AS ad
  FROM usable, range(CAST(json_array_length(payload, '$.ads') AS BIGINT)) t(i)),
t AS (SELECT area_v2, CAST(timezone('UTC', fetched_at) AS DATE) - CAST(make_timestamp(CASE WHEN json_type(ad, '$.list_time') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(ad, '$.list_time') AS BIGINT) WHEN json_type(ad, '$.list_time') = 'DOUBLE' AND TRY_CAST(json_extract_string(ad, '$.list_time') AS DOUBLE) = floor(TRY_CAST(json_extract_string(ad, '$.list_time') AS DOUBLE)) THEN CAST(TRY_CAST(json_extract_string(ad, '$.list_time') AS DOUBLE) AS BIGINT) END * 1000) AS DATE) AS d FROM a)
SELECT area_v2, CASE WHEN d < 0 THEN 'future' WHEN d = 0 THEN '0' WHEN d = 1 THEN '1' WHEN d <= 6 THEN '2-6'
                     WHEN d <= 29 THEN '7-29' ELSE '30+' END AS bucket, count(*) AS ads
FROM t WHERE d IS NOT NULL GROUP BY ALL
