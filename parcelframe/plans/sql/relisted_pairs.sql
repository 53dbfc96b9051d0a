-- Pairs of ads sharing account, subject, place, category and size (DuckDB dialect).
WITH k AS (
  SELECT DISTINCT ad_id, CASE WHEN regexp_replace(regexp_replace(account_id, '^\s+|\s+$', '', 'g'), '\.0$', '') NOT IN ('') AND lower(regexp_replace(regexp_replace(account_id, '^\s+|\s+$', '', 'g'), '\.0$', '')) <> 'nan' THEN regexp_replace(regexp_replace(account_id, '^\s+|\s+$', '', 'g'), '\.0$', '') END AS a, CASE WHEN regexp_replace(regexp_replace(lower(nfc_normalize(subject)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') NOT IN ('', 'nan') THEN regexp_replace(regexp_replace(lower(nfc_normalize(subject)), '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g') END AS s, area_v2, ward, category,
         round(TRY_CAST(CASE WHEN size::VARCHAR NOT IN ('nan', '-nan') THEN size END AS DECIMAL(18,6)), 1) AS sz
  FROM raw_ads WHERE ad_id IS NOT NULL),
kk AS (SELECT * FROM k WHERE a IS NOT NULL AND s IS NOT NULL AND sz IS NOT NULL),
p AS (SELECT DISTINCT x.ad_id AS ad_id_a, y.ad_id AS ad_id_b FROM kk x JOIN kk y USING (a, s, area_v2, ward, category, sz) WHERE x.ad_id < y.ad_id),
f AS (SELECT ad_id, min(list_time) AS fd FROM raw_ads WHERE ad_id IS NOT NULL GROUP BY ad_id)
SELECT ad_id_a, ad_id_b, fa.fd AS first_day_a, fb.fd AS first_day_b
FROM p JOIN f fa ON fa.ad_id = ad_id_a JOIN f fb ON fb.ad_id = ad_id_b
