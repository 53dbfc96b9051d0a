-- Raw ads per district missing from the configured list (DuckDB dialect).
SELECT r.region_v2, r.area_v2, count(*) AS raw_rows, count(DISTINCT r.ad_id) AS distinct_ads,
       min(r.list_time) AS first_day, max(r.list_time) AS last_day
FROM raw_ads r ANTI JOIN districts d ON d.region_v2 = r.region_v2 AND d.area_v2 = r.area_v2
GROUP BY r.region_v2, r.area_v2
