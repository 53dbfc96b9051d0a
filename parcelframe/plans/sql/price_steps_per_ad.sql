-- Each distinct (ad, day, price) with the change from the previous price (DuckDB dialect).
WITH d AS (SELECT DISTINCT ad_id, list_time, price FROM raw_ads WHERE ad_id IS NOT NULL AND price IS NOT NULL)
SELECT ad_id, list_time, price, lag(price) OVER w AS previous_price,
       100.0 * (price - lag(price) OVER w) / lag(price) OVER w AS change_pct
FROM d WINDOW w AS (PARTITION BY ad_id ORDER BY list_time, price)
