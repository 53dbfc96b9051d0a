-- Served rows superseded by a later raw version of the ad (DuckDB dialect).
WITH l AS (SELECT ad_id, max(list_time) AS d FROM raw_ads WHERE ad_id IS NOT NULL GROUP BY ad_id),
p AS (SELECT l.ad_id, l.d, max(r.price) / 1e9 AS price FROM l JOIN raw_ads r ON r.ad_id = l.ad_id AND r.list_time = l.d GROUP BY l.ad_id, l.d)
SELECT s.ad_id, s.list_time AS served_day, s.price AS served_price, p.d AS latest_raw_day, p.price AS latest_raw_price
FROM house_served s JOIN p ON p.ad_id = s.ad_id WHERE p.d > s.list_time
