-- Per crawl and district: usable pages and ads against the claimed total and quota (DuckDB dialect).
WITH usable AS (
  SELECT crawl_id, area_v2, page, fetched_at, json_array_length(payload, '$.ads') AS n_ads, TRY_CAST(TRY_CAST(trim(payload->>'$.total') AS DECIMAL(38,6)) AS BIGINT) AS total
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, area_v2, page ORDER BY fetched_at DESC, md5(payload) DESC) AS rn
        FROM ad_pages WHERE http_status = 200 AND coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)) x
  WHERE rn = 1),
a AS (SELECT crawl_id, area_v2, count(*) AS pages_landed, sum(n_ads) AS ads_landed,
             max(CASE WHEN page = 1 THEN total END) AS claimed_total FROM usable GROUP BY ALL),
l AS (SELECT DISTINCT crawl_id, area_v2 FROM ad_pages)
SELECT l.crawl_id, l.area_v2, coalesce(a.pages_landed, 0) AS pages_landed, CAST(coalesce(a.ads_landed, 0) AS BIGINT) AS ads_landed,
       a.claimed_total,
       CASE WHEN a.claimed_total IS NOT NULL THEN coalesce(a.ads_landed, 0) >= least(a.claimed_total, CAST(r.quota AS BIGINT)) END AS quota_reached
FROM l LEFT JOIN a USING (crawl_id, area_v2) LEFT JOIN crawl_runs r ON r.crawl_id = l.crawl_id
