-- The five wards with most distinct ads per day, ties kept (DuckDB dialect).
SELECT * FROM (SELECT list_time, area_v2, ward, ads, CAST(rank() OVER (PARTITION BY list_time ORDER BY ads DESC) AS INTEGER) AS rank
FROM (SELECT list_time, area_v2, ward, count(DISTINCT ad_id) AS ads FROM raw_ads GROUP BY ALL) s) r WHERE rank <= 5
