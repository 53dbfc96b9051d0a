-- Page requests still needed to finish stopped crawls (DuckDB dialect).
WITH usable AS (
  SELECT crawl_id, area_v2, page, json_array_length(payload, '$.ads') AS n_ads, TRY_CAST(TRY_CAST(trim(json_extract_string(payload, '$.total')) AS DECIMAL(38,6)) AS BIGINT) AS total
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, area_v2, page ORDER BY fetched_at DESC, md5(payload) DESC) AS rn
        FROM ad_pages WHERE http_status = 200 AND coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)) x WHERE rn = 1),
targets AS (SELECT r.crawl_id, d.area_v2, r.quota, r.page_size FROM crawl_runs r JOIN districts d ON d.region_v2 = r.region_v2
            WHERE r.status = 'stopped'),
st AS (SELECT crawl_id, area_v2, max(CASE WHEN page = 1 THEN total END) AS total, max(CASE WHEN page = 1 THEN 1 ELSE 0 END) AS has_first,
              sum(n_ads) AS ads, max(CASE WHEN n_ads = 0 THEN 1 ELSE 0 END) AS has_empty FROM usable GROUP BY ALL),
t AS (SELECT * FROM targets LEFT JOIN st USING (crawl_id, area_v2)),
first_missing AS (SELECT crawl_id, area_v2, 1 AS page, 0 AS page_offset, page_size AS page_limit FROM t WHERE coalesce(has_first, 0) = 0),
open AS (SELECT *, CAST(ceil(least(total, CAST(quota AS BIGINT)) / page_size) AS INTEGER) AS n FROM t
         WHERE has_first = 1 AND has_empty = 0 AND NOT coalesce(ads >= least(total, CAST(quota AS BIGINT)), false)
           AND coalesce(total <> 0, true)),
planned AS (SELECT crawl_id, area_v2, CAST(p AS INTEGER) AS page, CAST(page_size * (p - 1) AS INTEGER) AS page_offset, page_size AS page_limit
            FROM open, range(1, n + 1) r(p) WHERE n >= 1)
SELECT * FROM first_missing
UNION ALL
SELECT * FROM planned p WHERE NOT EXISTS (SELECT 1 FROM usable u WHERE u.crawl_id = p.crawl_id AND u.area_v2 = p.area_v2 AND u.page = p.page)
