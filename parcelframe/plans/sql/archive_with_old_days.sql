WITH old AS (SELECT ad_id, region_v2, area_v2, ward, list_time, category, price, price_million_per_m2, size, latitude, longitude, rooms
             FROM raw_ads WHERE list_time < (SELECT max(list_time) FROM raw_ads) - 30),
stored AS (SELECT *, 1 AS a, 0 AS r FROM ads_archive UNION ALL SELECT *, 0, 1 FROM old),
counted AS (SELECT * EXCLUDE (a, r), greatest(sum(a), sum(r)) AS n FROM stored GROUP BY ALL)
SELECT * EXCLUDE (n, i) FROM (SELECT *, unnest(range(n::BIGINT)) AS i FROM counted) t
