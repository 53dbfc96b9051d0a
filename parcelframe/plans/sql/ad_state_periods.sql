WITH stored AS (
  SELECT ad_id, list_time, price, CASE WHEN size::VARCHAR NOT IN ('nan', '-nan') THEN size END AS size, category, area_v2, ward FROM raw_ads
  UNION ALL
  SELECT ad_id, list_time, price, CASE WHEN size::VARCHAR NOT IN ('nan', '-nan') THEN size END, category, area_v2, ward FROM ads_archive
), daily AS (
  SELECT * FROM stored WHERE ad_id IS NOT NULL AND list_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY ad_id, list_time ORDER BY price DESC NULLS LAST, size DESC NULLS LAST,
                             category DESC NULLS LAST, area_v2 DESC NULLS LAST, ward DESC NULLS LAST) = 1
), marked AS (
  SELECT *, lag(list_time) OVER w IS NULL
         OR price IS DISTINCT FROM lag(price) OVER w OR size IS DISTINCT FROM lag(size) OVER w
         OR category IS DISTINCT FROM lag(category) OVER w OR area_v2 IS DISTINCT FROM lag(area_v2) OVER w
         OR ward IS DISTINCT FROM lag(ward) OVER w AS starts
  FROM daily WINDOW w AS (PARTITION BY ad_id ORDER BY list_time)
)
SELECT ad_id, list_time AS valid_from, lead(list_time) OVER (PARTITION BY ad_id ORDER BY list_time) AS valid_to,
       price, size, category, area_v2, ward
FROM marked WHERE starts
