-- New and returning ads per listing day (DuckDB dialect).
WITH d AS (SELECT DISTINCT ad_id, list_time FROM raw_ads WHERE ad_id IS NOT NULL),
f AS (SELECT ad_id, min(list_time) fd FROM d GROUP BY ad_id)
SELECT list_time, count(*) FILTER (WHERE list_time = fd) AS new_ads, count(*) FILTER (WHERE list_time > fd) AS returning_ads
FROM d JOIN f USING (ad_id) GROUP BY list_time
