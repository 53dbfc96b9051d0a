-- Distinct raw rows per category and 10-million price-per-m2 bucket (DuckDB dialect).
SELECT category, 10 * floor(price_million_per_m2 / 10) AS bucket_low, count(*) AS rows
FROM (SELECT DISTINCT * FROM raw_ads WHERE price_million_per_m2::VARCHAR NOT IN ('nan', '-nan')) r GROUP BY ALL
