-- Summary rows once each, flagging keys with conflicting rows (DuckDB dialect).
WITH d AS (SELECT DISTINCT * FROM summary_log)
SELECT *, count(*) OVER (PARTITION BY region_v2, area_v2, ward, list_time, category) > 1 AS conflicting FROM d
