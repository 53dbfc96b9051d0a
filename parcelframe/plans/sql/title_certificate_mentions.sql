-- Share of a district's ads whose subject or body mentions 'so hong', diacritics ignored (DuckDB dialect).
WITH r AS (SELECT ad_id, area_v2,
   coalesce(regexp_matches(regexp_replace(replace(strip_accents(lower(subject)), 'đ', 'd'), '\s+', ' ', 'g'), '\bso hong\b'), false)
   OR coalesce(regexp_matches(regexp_replace(replace(strip_accents(lower(body)), 'đ', 'd'), '\s+', ' ', 'g'), '\bso hong\b'), false) AS m
   FROM raw_ads WHERE ad_id IS NOT NULL),
a AS (SELECT ad_id, bool_or(m) AS m FROM r GROUP BY ad_id),
p AS (SELECT DISTINCT area_v2, ad_id FROM r)
SELECT area_v2, count(*) AS ads, count(*) FILTER (WHERE a.m) AS mentioning_ads, count(*) FILTER (WHERE a.m) / count(*) AS share
FROM p JOIN a USING (ad_id) GROUP BY area_v2
