-- Share of each category among a district's distinct ads (DuckDB dialect).
WITH d AS (SELECT DISTINCT area_v2, category, ad_id FROM raw_ads WHERE ad_id IS NOT NULL),
t AS (SELECT area_v2, count(DISTINCT ad_id) AS total FROM d GROUP BY area_v2)
SELECT area_v2, category, count(*) AS ads, count(*) / any_value(total) AS share FROM d JOIN t USING (area_v2) GROUP BY area_v2, category
