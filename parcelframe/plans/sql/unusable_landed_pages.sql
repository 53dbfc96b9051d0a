-- Landed pages that cannot be ingested, with the reason (DuckDB dialect).
SELECT crawl_id, area_v2, page, fetched_at, http_status,
       CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'status' ELSE 'corrupt' END AS reason
FROM ad_pages WHERE http_status IS NULL OR http_status <> 200 OR NOT coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)
