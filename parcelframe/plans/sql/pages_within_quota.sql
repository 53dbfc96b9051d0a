-- Usable pages of each crawl and district within the per-district quota (DuckDB dialect).
WITH usable AS (
  SELECT crawl_id, area_v2, page, fetched_at, json_array_length(payload, '$.ads') AS n_ads, TRY_CAST(TRY_CAST(trim(payload->>'$.total') AS DECIMAL(38,6)) AS BIGINT) AS total
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, area_v2, page ORDER BY fetched_at DESC, md5(payload) DESC) AS rn
        FROM ad_pages WHERE http_status = 200 AND coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)) x
  WHERE rn = 1),
w AS (SELECT u.*, least(u.total, CAST(r.quota AS BIGINT)) AS target,
             sum(n_ads) OVER (PARTITION BY u.crawl_id, u.area_v2 ORDER BY page ROWS UNBOUNDED PRECEDING) AS running_ads,
             max(CASE WHEN n_ads = 0 THEN 1 ELSE 0 END) OVER (PARTITION BY u.crawl_id, u.area_v2 ORDER BY page ROWS UNBOUNDED PRECEDING) AS empty_seen
      FROM usable u LEFT JOIN crawl_runs r USING (crawl_id)),
w2 AS (SELECT *, max(CASE WHEN running_ads >= target THEN 1 ELSE 0 END) OVER (PARTITION BY crawl_id, area_v2 ORDER BY page
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reached_before FROM w)
SELECT crawl_id, area_v2, page, CAST(n_ads AS INTEGER) AS ads, running_ads FROM w2
WHERE empty_seen = 0 AND coalesce(reached_before, 0) = 0
