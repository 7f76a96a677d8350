"""Reference SQL (DuckDB dialect) for the place jobs, over the raw tables."""

from trailmix.plans.checkin_sql import HAVERSINE, LOCATED_CHECKINS
from trailmix.plans.post_sql import DISTINCT_POSTS, POST_POLARITY

ANONYMOUS_CHECKIN_RELEASE = f"""
WITH r AS (SELECT DISTINCT * FROM ({LOCATED_CHECKINS})),
a AS (SELECT country_code, city_id, user_id, CAST(local_time AS DATE) AS d, CAST(date_trunc('month', local_time) AS DATE) AS m FROM r),
g1 AS (SELECT 1 AS level, country_code, city_id, d AS period_start, count(*) AS n_checkins, count(DISTINCT user_id) AS n_users FROM a GROUP BY ALL HAVING n_users >= 10),
b AS (SELECT a.* FROM a ANTI JOIN g1 ON a.city_id = g1.city_id AND a.d = g1.period_start),
g2 AS (SELECT 2 AS level, country_code, city_id, m AS period_start, count(*) AS n_checkins, count(DISTINCT user_id) AS n_users FROM b GROUP BY ALL HAVING n_users >= 10),
c AS (SELECT b.* FROM b ANTI JOIN g2 ON b.city_id = g2.city_id AND b.m = g2.period_start),
g3 AS (SELECT 3 AS level, country_code, NULL::BIGINT AS city_id, m AS period_start, count(*) AS n_checkins, count(DISTINCT user_id) AS n_users
       FROM c GROUP BY country_code, m HAVING n_users >= 10),
e AS (SELECT c.* FROM c ANTI JOIN g3 ON c.country_code = g3.country_code AND c.m = g3.period_start),
g4 AS (SELECT 4 AS level, country_code, NULL::BIGINT AS city_id, NULL::DATE AS period_start, count(*) AS n_checkins, count(DISTINCT user_id) AS n_users
       FROM e GROUP BY country_code HAVING n_users >= 10)
SELECT * FROM g1 UNION ALL SELECT * FROM g2 UNION ALL SELECT * FROM g3 UNION ALL SELECT * FROM g4
"""

SENTIMENT_HOT_SPOTS = f"""
WITH k AS (SELECT d.place_name, d.lat, d.lon, s.polarity FROM ({DISTINCT_POSTS}) d JOIN ({POST_POLARITY}) s USING (post_id)
           WHERE d.country = 'United States' AND d.place_type = 'city' AND d.lang = 'en'),
v AS (SELECT place_name, median(lat) AS lat, median(lon) AS lon FROM k WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180 GROUP BY place_name),
p AS (SELECT place_name, any_value(v.lat) AS lat, any_value(v.lon) AS lon, count(*) AS n_posts, avg(polarity) AS mean_polarity FROM k JOIN v USING (place_name) GROUP BY place_name),
t AS (SELECT count(*) AS n, avg(mean_polarity) AS m, stddev_pop(mean_polarity) AS s, min(mean_polarity) < max(mean_polarity) AS differ FROM p),
w AS (SELECT a.place_name, count(*) AS n_near, sum(b.mean_polarity) AS total
      FROM p a JOIN p b ON {HAVERSINE.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon")} <= 200 GROUP BY a.place_name)
SELECT place_name, lat, lon, n_posts, mean_polarity, n_near,
       CASE WHEN differ AND n_near < n THEN (total - n_near * m) / (s * sqrt((n * n_near - n_near * n_near) / (n - 1))) END AS z_score
FROM p JOIN w USING (place_name), t
"""
