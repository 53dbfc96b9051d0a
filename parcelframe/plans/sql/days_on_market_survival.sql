WITH ads AS (SELECT ad_id, category, list_time FROM raw_ads UNION ALL SELECT ad_id, category, list_time FROM ads_archive),
today AS (SELECT max(list_time) AS t FROM ads),
each AS (SELECT ad_id, min(list_time) AS a, max(list_time) + 29 AS z,
                (SELECT min(category) FROM ads x WHERE x.ad_id = ads.ad_id AND x.list_time = max(ads.list_time)) AS category
         FROM ads WHERE ad_id IS NOT NULL GROUP BY ad_id),
stay AS (SELECT category, z < t AS gone, least(z, t) - a + 1 AS days FROM each, today),
risk AS (SELECT g.category, g.days, (SELECT count(*) FROM stay s WHERE s.category = g.category AND s.days >= g.days) AS at_risk, g.gone
         FROM (SELECT category, days, count(*) AS gone FROM stay WHERE gone GROUP BY ALL) g)
SELECT category, days, at_risk, gone,
       product(1 - gone / at_risk) OVER (PARTITION BY category ORDER BY days) AS share_left
FROM risk
