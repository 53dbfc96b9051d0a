-- Per ad id seen in usable pages: crawls, first and last fetch, districts, versions (DuckDB dialect).
WITH usable AS (
  SELECT crawl_id, area_v2, page, fetched_at, payload
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, area_v2, page ORDER BY fetched_at DESC, md5(payload) DESC) AS rn
        FROM ad_pages WHERE http_status = 200 AND coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)) x
  WHERE rn = 1),
a AS (SELECT crawl_id, area_v2, fetched_at, CAST(i AS INTEGER) AS position, json_extract(payload, '$.ads[' || i || ']') AS ad
  FROM usable, range(CAST(json_array_length(payload, '$.ads') AS BIGINT)) t(i)),
t AS (SELECT CASE WHEN json_type(ad, '$.ad_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(ad, '$.ad_id') AS BIGINT) WHEN json_type(ad, '$.ad_id') = 'DOUBLE' AND TRY_CAST(json_extract_string(ad, '$.ad_id') AS DOUBLE) = floor(TRY_CAST(json_extract_string(ad, '$.ad_id') AS DOUBLE)) THEN CAST(TRY_CAST(json_extract_string(ad, '$.ad_id') AS DOUBLE) AS BIGINT) END AS ad_id, CASE WHEN json_type(ad, '$.list_time') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(ad, '$.list_time') AS BIGINT) WHEN json_type(ad, '$.list_time') = 'DOUBLE' AND TRY_CAST(json_extract_string(ad, '$.list_time') AS DOUBLE) = floor(TRY_CAST(json_extract_string(ad, '$.list_time') AS DOUBLE)) THEN CAST(TRY_CAST(json_extract_string(ad, '$.list_time') AS DOUBLE) AS BIGINT) END AS ms, crawl_id, area_v2, fetched_at FROM a)
SELECT ad_id, count(DISTINCT crawl_id) AS crawls, min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       count(DISTINCT area_v2) AS districts, count(DISTINCT ms) AS versions
FROM t WHERE ad_id IS NOT NULL GROUP BY ad_id
