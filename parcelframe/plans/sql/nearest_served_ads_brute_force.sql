-- Five nearest served ads of the same category within 1 km, by comparing every pair (DuckDB dialect).
WITH a AS (SELECT * FROM (SELECT ad_id, category, latitude, longitude,
        row_number() OVER (PARTITION BY ad_id ORDER BY list_time DESC, latitude, longitude) AS r
        FROM house_served WHERE ad_id IS NOT NULL AND latitude::VARCHAR NOT IN ('nan', '-nan') AND longitude::VARCHAR NOT IN ('nan', '-nan')) x WHERE r = 1),
p AS (SELECT x.ad_id, y.ad_id AS nid,
        2 * 6371008.8 * asin(sqrt(least(1.0, pow(sin((radians(y.latitude) - radians(x.latitude)) / 2), 2)
          + cos(radians(x.latitude)) * cos(radians(y.latitude)) * pow(sin((radians(y.longitude) - radians(x.longitude)) / 2), 2)))) AS d
      FROM a x JOIN a y ON x.category = y.category AND x.ad_id <> y.ad_id)
SELECT ad_id, CAST(rank AS INTEGER) AS rank, nid AS neighbour_ad_id, d AS distance_m
FROM (SELECT *, row_number() OVER (PARTITION BY ad_id ORDER BY d, nid) AS rank FROM p WHERE d <= 1000) q WHERE rank <= 5
