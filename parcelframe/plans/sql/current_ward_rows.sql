-- One current ward row per ward with a normalised name (DuckDB dialect).
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY area_v2, ward ORDER BY updated_at DESC, population DESC NULLS LAST, ward_name ASC) AS r FROM ward_info) x WHERE r = 1)
SELECT ward, area_v2,
       array_to_string(list_transform(string_split(regexp_replace(regexp_replace(nfc_normalize(ward_name), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g'), ' '),
                                      lambda w: upper(w[1]) || lower(w[2:])), ' ') AS ward_name,
       ward_kind, population, area_km2, updated_at
FROM d
