WITH ads AS (SELECT ad_id, area_v2, ward, list_time FROM raw_ads UNION ALL SELECT ad_id, area_v2, ward, list_time FROM ads_archive),
daily AS (SELECT area_v2, ward, list_time, count(DISTINCT ad_id) AS ads FROM ads GROUP BY ALL)
SELECT d.area_v2, d.ward, d.list_time, d.ads, w.ward_name, w.population, w.updated_at,
       CASE WHEN w.population <> 0 THEN d.ads * 10000.0 / w.population END AS ads_per_10k
FROM daily d LEFT JOIN LATERAL (
  SELECT * FROM ward_info w
  WHERE w.area_v2 = d.area_v2 AND w.ward = d.ward AND CAST(w.updated_at AS DATE) <= d.list_time
  ORDER BY updated_at DESC, population DESC NULLS LAST, ward_name LIMIT 1) w ON true
