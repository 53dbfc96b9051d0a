-- Rows far from their district-category median price per m2, in scaled MADs (DuckDB dialect).
WITH r AS (SELECT DISTINCT * FROM raw_ads WHERE price_million_per_m2::VARCHAR NOT IN ('nan', '-nan')),
m AS (SELECT area_v2, category, quantile_cont(price_million_per_m2, 0.5) AS med FROM r GROUP BY ALL),
d AS (SELECT r.ad_id, r.list_time, r.area_v2, r.category, r.price_million_per_m2, m.med, abs(r.price_million_per_m2 - m.med) AS dev
      FROM r JOIN m USING (area_v2, category)),
mad AS (SELECT area_v2, category, quantile_cont(dev, 0.5) AS mad FROM d GROUP BY ALL)
SELECT ad_id, list_time, area_v2, category, price_million_per_m2, med AS median_price_per_m2, mad
FROM d JOIN mad USING (area_v2, category) WHERE mad > 0 AND dev > 7.413 * mad
