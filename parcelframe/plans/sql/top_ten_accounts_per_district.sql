-- The ten accounts with most distinct ads per district, ties kept (DuckDB dialect).
WITH a AS (SELECT area_v2, ad_id, CASE WHEN regexp_replace(regexp_replace(account_id, '^\s+|\s+$', '', 'g'), '\.0$', '') NOT IN ('') AND lower(regexp_replace(regexp_replace(account_id, '^\s+|\s+$', '', 'g'), '\.0$', '')) <> 'nan' THEN regexp_replace(regexp_replace(account_id, '^\s+|\s+$', '', 'g'), '\.0$', '') END AS account_id FROM raw_ads),
s AS (SELECT area_v2, account_id, count(DISTINCT ad_id) AS ads FROM a WHERE account_id IS NOT NULL GROUP BY ALL)
SELECT * FROM (SELECT area_v2, account_id, ads, CAST(rank() OVER (PARTITION BY area_v2 ORDER BY ads DESC) AS INTEGER) AS rank FROM s) r WHERE rank <= 10
