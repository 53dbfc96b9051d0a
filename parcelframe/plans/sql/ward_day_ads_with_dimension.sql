-- Daily distinct ads per ward joined to the latest ward dimension row (DuckDB dialect).
WITH s AS (SELECT area_v2, ward, list_time, count(DISTINCT ad_id) AS ads FROM raw_ads GROUP BY ALL),
dim AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area_v2, ward ORDER BY updated_at DESC, population DESC NULLS LAST, ward_name ASC) AS r FROM ward_info) x WHERE r = 1)
SELECT s.area_v2, s.ward, s.list_time, s.ads, dim.ward_name, dim.population,
       CASE WHEN dim.population <> 0 THEN s.ads * 10000.0 / dim.population END AS ads_per_10k
FROM s LEFT JOIN dim USING (area_v2, ward)
