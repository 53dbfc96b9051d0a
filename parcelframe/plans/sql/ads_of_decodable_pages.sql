-- One row per ad of every page whose body is a JSON object with an ads array (DuckDB dialect).
WITH pages AS (SELECT * FROM ad_pages WHERE coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)),
a AS (SELECT crawl_id, area_v2, page, fetched_at, payload, CAST(i AS INTEGER) AS position, json_extract(payload, '$.ads[' || i || ']') AS ad
  FROM pages, range(CAST(json_array_length(payload, '$.ads') AS BIGINT)) t(i))
SELECT crawl_id, area_v2, page, fetched_at, position,
       CASE WHEN json_type(payload, '$.total') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(payload, '$.total') AS BIGINT)
            WHEN json_type(payload, '$.total') = 'DOUBLE' THEN CAST(trunc(CAST(json_extract_string(payload, '$.total') AS DOUBLE)) AS BIGINT) END AS total,
       CASE WHEN json_type(ad, '$.ad_id') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(ad, '$.ad_id') AS BIGINT) WHEN json_type(ad, '$.ad_id') = 'DOUBLE' AND TRY_CAST(json_extract_string(ad, '$.ad_id') AS DOUBLE) = floor(TRY_CAST(json_extract_string(ad, '$.ad_id') AS DOUBLE)) THEN CAST(TRY_CAST(json_extract_string(ad, '$.ad_id') AS DOUBLE) AS BIGINT) END AS ad_id, CASE WHEN json_type(ad, '$.list_time') IN ('UBIGINT', 'BIGINT') THEN CAST(json_extract_string(ad, '$.list_time') AS BIGINT) WHEN json_type(ad, '$.list_time') = 'DOUBLE' AND TRY_CAST(json_extract_string(ad, '$.list_time') AS DOUBLE) = floor(TRY_CAST(json_extract_string(ad, '$.list_time') AS DOUBLE)) THEN CAST(TRY_CAST(json_extract_string(ad, '$.list_time') AS DOUBLE) AS BIGINT) END AS list_time_ms
FROM a
