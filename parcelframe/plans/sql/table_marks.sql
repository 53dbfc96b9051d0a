-- The largest list_time of each stored table, as a date and as text (DuckDB dialect).
SELECT 'raw_ads' AS table_name, max(list_time) AS mark, strftime(max(list_time), '%Y-%m-%d') AS mark_text FROM raw_ads
UNION ALL SELECT 'house_served', max(list_time), strftime(max(list_time), '%Y-%m-%d') FROM house_served
UNION ALL SELECT 'summary_log', max(list_time), strftime(max(list_time), '%Y-%m-%d') FROM summary_log
