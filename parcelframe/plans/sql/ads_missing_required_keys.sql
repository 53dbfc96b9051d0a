-- Ads of usable pages missing a required key, with the missing keys in order (DuckDB dialect).
WITH usable AS (
  SELECT crawl_id, area_v2, page, fetched_at, payload
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, area_v2, page ORDER BY fetched_at DESC, md5(payload) DESC) AS rn
        FROM ad_pages WHERE http_status = 200 AND coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)) x
  WHERE rn = 1),
a AS (SELECT crawl_id, area_v2, page, CAST(i AS INTEGER) AS position, json_extract(payload, '$.ads[' || i || ']') AS ad
  FROM usable, range(CAST(json_array_length(payload, '$.ads') AS BIGINT)) t(i)),
m AS (SELECT crawl_id, area_v2, page, position, CASE WHEN json_type(ad, '$.ad_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(ad, '$.ad_id') AS BIGINT) WHEN json_type(ad, '$.ad_id') = 'DOUBLE' AND TRY_CAST(json_extract_string(ad, '$.ad_id') AS DOUBLE) = floor(TRY_CAST(json_extract_string(ad, '$.ad_id') AS DOUBLE)) THEN CAST(TRY_CAST(json_extract_string(ad, '$.ad_id') AS DOUBLE) AS BIGINT) END AS ad_id, concat_ws(',', CASE WHEN TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.list_time')) AS DECIMAL(38,6)) AS BIGINT) IS NULL THEN 'list_time' END, CASE WHEN TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.category')) AS DECIMAL(38,6)) AS BIGINT) IS NULL THEN 'category' END, CASE WHEN TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.area')) AS DECIMAL(38,6)) AS BIGINT) IS NULL THEN 'area' END, CASE WHEN TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.region')) AS DECIMAL(38,6)) AS BIGINT) IS NULL THEN 'region' END, CASE WHEN TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.region_v2')) AS DECIMAL(38,6)) AS BIGINT) IS NULL THEN 'region_v2' END, CASE WHEN TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.area_v2')) AS DECIMAL(38,6)) AS BIGINT) IS NULL THEN 'area_v2' END, CASE WHEN TRY_CAST(TRY_CAST(trim(json_extract_string(ad, '$.ward')) AS DECIMAL(38,6)) AS BIGINT) IS NULL THEN 'ward' END) AS missing FROM a)
SELECT * FROM m WHERE missing <> ''
