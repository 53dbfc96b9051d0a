-- Wards used by ads but missing from the ward dimension (DuckDB dialect).
SELECT r.area_v2, r.ward, count(*) AS raw_rows, count(DISTINCT r.ad_id) AS distinct_ads
FROM raw_ads r ANTI JOIN ward_info w ON w.area_v2 = r.area_v2 AND w.ward = r.ward
GROUP BY r.area_v2, r.ward
