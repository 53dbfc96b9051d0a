-- Page requests per crawl and district, planned from page 1's total (DuckDB dialect).
WITH usable AS (
  SELECT crawl_id, area_v2, page, fetched_at, json_array_length(payload, '$.ads') AS n_ads, TRY_CAST(TRY_CAST(trim(payload->>'$.total') AS DECIMAL(38,6)) AS BIGINT) AS total
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, area_v2, page ORDER BY fetched_at DESC, md5(payload) DESC) AS rn
        FROM ad_pages WHERE http_status = 200 AND coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)) x
  WHERE rn = 1),
f AS (SELECT u.crawl_id, u.area_v2, u.total, r.quota, r.page_size
      FROM usable u JOIN crawl_runs r USING (crawl_id)
      JOIN districts d ON d.area_v2 = u.area_v2 AND d.region_v2 = r.region_v2
      WHERE u.page = 1 AND u.n_ads > 0),
n AS (SELECT *, CAST(ceil(least(total, CAST(quota AS BIGINT)) / page_size) AS INTEGER) AS n_pages FROM f)
SELECT crawl_id, area_v2, CAST(p AS INTEGER) AS page, CAST(page_size * (p - 1) AS INTEGER) AS page_offset, page_size AS page_limit
FROM n, range(1, n_pages + 1) t(p) WHERE n_pages >= 1
