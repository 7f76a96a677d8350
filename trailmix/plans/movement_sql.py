"""Reference SQL (DuckDB dialect) for the movement jobs, over the raw tables. Pairs and
nearest cities are found by brute force, which is fine for test sizes."""

from trailmix.plans.checkin_sql import HAVERSINE, LOCATED_CHECKINS, USER_HOME_CITY, VALID_CHECKINS

_VISITS = f"SELECT DISTINCT user_id, checkin_id, utc_time, lat, lon FROM ({VALID_CHECKINS})"
_VISIT_ORDER = "PARTITION BY user_id ORDER BY utc_time, checkin_id, lat, lon"

USER_ENCOUNTERS = f"""
WITH v AS ({_VISITS}),
met AS (SELECT a.user_id AS user_a, b.user_id AS user_b, a.checkin_id AS ca, b.checkin_id AS cb, a.utc_time AS ta, b.utc_time AS tb,
               {HAVERSINE.format(lat1="a.lat", lon1="a.lon", lat2="b.lat", lon2="b.lon")} AS km
        FROM v a JOIN v b ON b.utc_time BETWEEN a.utc_time - INTERVAL 1 HOUR AND a.utc_time + INTERVAL 1 HOUR AND a.user_id < b.user_id)
SELECT user_a, user_b, count(DISTINCT (ca, cb)) AS n_meetings, min(least(ta, tb)) AS first_utc, max(greatest(ta, tb)) AS last_utc, min(km) AS min_km
FROM met WHERE km <= 1 GROUP BY user_a, user_b
"""

TRIPS_AWAY_FROM_HOME = f"""
WITH loc AS (SELECT DISTINCT user_id, checkin_id, utc_time, lat, lon, city_id, country_code FROM ({LOCATED_CHECKINS})),
h AS (SELECT h.user_id, c.lat AS hlat, c.lon AS hlon FROM ({USER_HOME_CITY}) h JOIN cities c USING (city_id)),
d AS (SELECT loc.*, {HAVERSINE.format(lat1="lat", lon1="lon", lat2="hlat", lon2="hlon")} AS km FROM loc JOIN h USING (user_id)),
s AS (SELECT *, CASE WHEN km > 100 AND NOT coalesce(lag(km) OVER w > 100, false) THEN 1 ELSE 0 END AS starts FROM d WINDOW w AS ({_VISIT_ORDER})),
t AS (SELECT *, CAST(sum(starts) OVER ({_VISIT_ORDER} ROWS UNBOUNDED PRECEDING) AS INTEGER) AS trip_no FROM s),
far AS (SELECT *, max(km) OVER (PARTITION BY user_id, trip_no) AS max_km FROM t WHERE km > 100)
SELECT user_id, trip_no, min(utc_time) AS start_utc, max(utc_time) AS end_utc, count(DISTINCT checkin_id) AS n_checkins,
       count(DISTINCT country_code) AS n_countries, max(km) AS max_km, min(city_id) FILTER (km = max_km) AS far_city_id
FROM far GROUP BY user_id, trip_no
"""

IMPOSSIBLE_TRAVEL = f"""
WITH p AS (SELECT user_id, lag(checkin_id) OVER w AS from_checkin_id, lag(utc_time) OVER w AS from_utc, checkin_id AS to_checkin_id, utc_time AS to_utc,
                  lat, lon, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon
           FROM ({_VISITS}) WINDOW w AS ({_VISIT_ORDER})),
k AS (SELECT *, {HAVERSINE.format(lat1="plat", lon1="plon", lat2="lat", lon2="lon")} AS km, date_diff('second', from_utc, to_utc) AS seconds
      FROM p WHERE from_checkin_id <> to_checkin_id)
SELECT user_id, from_checkin_id, from_utc, to_checkin_id, to_utc, km, seconds, km / (nullif(seconds, 0) / 3600) AS speed_kmh
FROM k WHERE km >= 1 AND (seconds = 0 OR speed_kmh > 1000)
"""

USER_RETENTION_COHORTS = f"""
WITH m AS (SELECT DISTINCT user_id, CAST(date_trunc('month', local_time) AS DATE) AS month FROM ({VALID_CHECKINS})),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, count(*) AS n_users, cohort_size, count(*) / cohort_size AS retention
FROM m JOIN c USING (user_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""

CHECKIN_HEATMAP_TILES = f"""
WITH p AS (SELECT checkin_id, user_id, lon, radians(greatest(least(lat, 85.0511287), -85.0511287)) AS a, CAST(unnest(range(13)) AS INTEGER) AS zoom FROM ({VALID_CHECKINS})),
t AS (SELECT checkin_id, user_id, zoom, CAST(least(floor(2 ** zoom * (lon + 180) / 360), 2 ** zoom - 1) AS INTEGER) AS tile_x,
             CAST(floor(2 ** zoom * (1 - ln(tan(a) + 1 / cos(a)) / pi()) / 2) AS INTEGER) AS tile_y FROM p)
SELECT zoom, tile_x, tile_y, count(DISTINCT checkin_id) AS n_checkins, count(DISTINCT user_id) AS n_users FROM t GROUP BY zoom, tile_x, tile_y
"""

# Positions of latitude a and longitude o when the latitude is taken for the distance from the pole.
_POLAR = "6371 * sin(radians({t}.lat)) * cos(radians({t}.lon)) AS x, 6371 * sin(radians({t}.lat)) * sin(radians({t}.lon)) AS y, 6371 * cos(radians({t}.lat)) AS z"

ORIGINAL_CITY_MATCH_AUDIT = f"""
WITH pos AS (SELECT lat, lon, any_value(city_id) AS true_id, any_value(country_code) AS true_country, any_value(dist_km) AS true_km, count(*) AS n
             FROM ({LOCATED_CHECKINS}) GROUP BY lat, lon),
p AS (SELECT *, {_POLAR.format(t="pos")} FROM pos),
c AS (SELECT city_id, country_code, lat AS clat, lon AS clon, {_POLAR.format(t="cities")} FROM cities WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
d AS (SELECT p.* EXCLUDE (x, y, z), c.* EXCLUDE (x, y, z), sqrt(pow(p.x - c.x, 2) + pow(p.y - c.y, 2) + pow(p.z - c.z, 2)) AS dist FROM p CROSS JOIN c),
m AS (SELECT *, min(dist) OVER (PARTITION BY lat, lon) AS least_dist FROM d),
o AS (SELECT * FROM m WHERE dist <= least_dist + 1e-6 QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY city_id) = 1)
SELECT true_country AS country_code, CAST(sum(n) AS BIGINT) AS n_checkins, CAST(sum(CASE WHEN city_id <> true_id THEN n ELSE 0 END) AS BIGINT) AS n_other_city,
       CAST(sum(CASE WHEN country_code IS DISTINCT FROM true_country THEN n ELSE 0 END) AS BIGINT) AS n_other_country,
       sum(n * ({HAVERSINE.format(lat1="lat", lon1="lon", lat2="clat", lon2="clon")} - true_km)) / sum(n) AS mean_extra_km
FROM o GROUP BY true_country
"""
