-- Active ads per day and district, by checking every day against every ad (DuckDB dialect).
WITH v AS (SELECT DISTINCT ad_id, list_time, area_v2 FROM raw_ads WHERE ad_id IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series((SELECT min(list_time) FROM raw_ads), (SELECT max(list_time) FROM raw_ads), INTERVAL 1 DAY)) AS DATE) AS d),
latest AS (SELECT days.d, v.ad_id, max(v.list_time) AS lt FROM days JOIN v ON v.list_time <= days.d GROUP BY days.d, v.ad_id)
SELECT l.d AS list_time, v.area_v2, count(DISTINCT l.ad_id) AS active_ads
FROM latest l JOIN v ON v.ad_id = l.ad_id AND v.list_time = l.lt
WHERE l.lt >= l.d - INTERVAL 29 DAY
GROUP BY l.d, v.area_v2
