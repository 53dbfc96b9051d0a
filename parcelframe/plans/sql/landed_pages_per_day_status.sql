-- Landed pages per UTC fetch day, status and body usability (DuckDB dialect).
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day, http_status, coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false) AS usable, count(*) AS pages
FROM ad_pages GROUP BY ALL
