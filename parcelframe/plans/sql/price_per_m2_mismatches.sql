-- Rows whose price per m2 differs from price / size by more than 1% (DuckDB dialect).
SELECT * FROM (
  SELECT ad_id, list_time, price, size, price_million_per_m2, price / size / 1e6 AS implied_price_per_m2,
         (price_million_per_m2 - price / size / 1e6) / (price / size / 1e6) AS relative_gap
  FROM raw_ads
  WHERE price IS NOT NULL AND size::VARCHAR NOT IN ('nan', '-nan') AND price_million_per_m2::VARCHAR NOT IN ('nan', '-nan') AND size > 0) r
WHERE abs(relative_gap) > 0.01
