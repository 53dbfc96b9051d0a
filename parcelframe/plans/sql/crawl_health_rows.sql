-- One health row per crawl run (DuckDB dialect).
WITH p AS (SELECT crawl_id, count(*) AS pages,
                  count(*) FILTER (WHERE http_status <> 200 OR NOT coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)) AS error_pages,
                  count(DISTINCT area_v2) AS districts
           FROM ad_pages GROUP BY crawl_id)
SELECT r.crawl_id, r.status, coalesce(p.pages, 0) AS pages, coalesce(p.error_pages, 0) AS error_pages,
       coalesce(p.districts, 0) AS districts,
       (epoch_us(r.finished_at) - epoch_us(r.started_at)) / 1e6 AS duration_s
FROM crawl_runs r LEFT JOIN p USING (crawl_id)
