-- Per normalised account and day: distinct ads, districts and rows (DuckDB dialect).
WITH a AS (SELECT CASE WHEN regexp_replace(regexp_replace(account_id, '^\s+|\s+$', '', 'g'), '\.0$', '') NOT IN ('') AND lower(regexp_replace(regexp_replace(account_id, '^\s+|\s+$', '', 'g'), '\.0$', '')) <> 'nan' THEN regexp_replace(regexp_replace(account_id, '^\s+|\s+$', '', 'g'), '\.0$', '') END AS account_id, list_time, ad_id, area_v2 FROM raw_ads)
SELECT account_id, list_time, count(DISTINCT ad_id) AS ads, count(DISTINCT area_v2) AS districts, count(*) AS raw_rows
FROM a WHERE account_id IS NOT NULL GROUP BY ALL
