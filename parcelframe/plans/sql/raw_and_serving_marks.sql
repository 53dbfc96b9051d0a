-- The raw and serving marks and whether raw holds newer days (DuckDB dialect).
WITH s AS (SELECT max(list_time) AS m FROM raw_ads), t AS (SELECT max(list_time) AS m FROM summary_log)
SELECT s.m AS source_mark, t.m AS target_mark, (s.m IS NOT NULL AND (t.m IS NULL OR t.m < s.m)) AS has_new_data,
       strftime(s.m, '%Y-%m-%d') AS source_text, strftime(t.m, '%Y-%m-%d') AS target_text FROM s, t
