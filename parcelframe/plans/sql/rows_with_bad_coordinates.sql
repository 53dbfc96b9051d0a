-- Rows with missing coordinates or coordinates outside the city box (DuckDB dialect).
SELECT * FROM (
  SELECT ad_id, list_time, area_v2,
         CASE WHEN latitude::VARCHAR NOT IN ('nan', '-nan') THEN latitude END AS latitude,
         CASE WHEN longitude::VARCHAR NOT IN ('nan', '-nan') THEN longitude END AS longitude,
         CASE WHEN NOT coalesce(latitude::VARCHAR NOT IN ('nan', '-nan'), false) OR NOT coalesce(longitude::VARCHAR NOT IN ('nan', '-nan'), false) THEN 'missing'
              WHEN latitude NOT BETWEEN 10.3 AND 11.2 OR longitude NOT BETWEEN 106.3 AND 107.1 THEN 'out_of_area' END AS reason
  FROM raw_ads) r
WHERE reason IS NOT NULL
