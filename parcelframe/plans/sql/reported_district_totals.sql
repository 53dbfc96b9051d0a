-- The API's reported total per district and UTC day, from the day's latest page 1 (DuckDB dialect).
WITH usable AS (
  SELECT crawl_id, area_v2, page, fetched_at, json_array_length(payload, '$.ads') AS n_ads, TRY_CAST(TRY_CAST(trim(payload->>'$.total') AS DECIMAL(38,6)) AS BIGINT) AS total
  FROM (SELECT *, row_number() OVER (PARTITION BY crawl_id, area_v2, page ORDER BY fetched_at DESC, md5(payload) DESC) AS rn
        FROM ad_pages WHERE http_status = 200 AND coalesce(json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' AND json_type(TRY_CAST(payload AS JSON), '$.ads') = 'ARRAY', false)) x
  WHERE rn = 1)
SELECT area_v2, CAST(timezone('UTC', fetched_at) AS DATE) AS fetch_day,
       arg_max(total, (epoch_us(fetched_at), coalesce(total, -9223372036854775807))) AS reported_total, count(*) AS fetches
FROM usable WHERE page = 1 GROUP BY ALL
