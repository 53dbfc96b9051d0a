-- One row per ad: first and last day, versions, rows, first and last price (DuckDB dialect).
WITH r AS (SELECT * FROM raw_ads WHERE ad_id IS NOT NULL),
b AS (SELECT ad_id, min(list_time) f, max(list_time) l, count(DISTINCT list_time) v, count(*) n FROM r GROUP BY ad_id)
SELECT b.ad_id, f AS first_day, l AS last_day, v AS versions, n AS raw_rows,
       min(CASE WHEN r.list_time = f THEN r.price END) AS first_price,
       max(CASE WHEN r.list_time = l THEN r.price END) AS last_price
FROM b JOIN r USING (ad_id) GROUP BY b.ad_id, f, l, v, n
