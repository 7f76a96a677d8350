"""Reference SQL (DuckDB dialect) for the check-in jobs.

Each constant states what a job returns over the raw tables registered as
views under their own names (``checkins``, ``cities``). The tests run these
with DuckDB and compare the results with the Spark jobs. The nearest city is
found by brute force over distinct positions here, which is fine for test
sizes.
"""

# Valid check-ins, repeats included: strict y-M-d H:m:s time, offset and an in-range position.
VALID_CHECKINS = r"""
SELECT checkin_id, user_id, session_id, ts AS utc_time, tz_offset_min,
       ts + to_minutes(tz_offset_min) AS local_time, lat, lon, category, subcategory
FROM (SELECT *, CASE WHEN regexp_full_match(utc_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}')
                     THEN try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') END AS ts
      FROM checkins) c
WHERE ts IS NOT NULL AND tz_offset_min IS NOT NULL
  AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""

# Great-circle distance in km between (lat1, lon1) and (lat2, lon2), degrees.
_HAV_A = (
    "(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
    " + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2))"
)
# DuckDB's least() skips nulls, so the clamp is a CASE that keeps a null input null.
HAVERSINE = "2 * 6371.0 * asin(sqrt(CASE WHEN " + _HAV_A + " > 1 THEN 1.0 ELSE " + _HAV_A + " END))"

_PAIR_DIST = HAVERSINE.format(lat1="p.lat", lon1="p.lon", lat2="c.lat", lon2="c.lon")

# Nearest valid city of every distinct valid position, ties within 1e-9 relative to the lowest city_id.
NEAREST_OF_POSITIONS = f"""
WITH pos AS (SELECT DISTINCT lat, lon FROM ({VALID_CHECKINS})),
vc AS (SELECT * FROM cities WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pairs AS (SELECT p.lat, p.lon, c.city_id, {_PAIR_DIST} AS d FROM pos p CROSS JOIN vc c),
best AS (SELECT lat, lon, min(d) AS dmin FROM pairs GROUP BY lat, lon)
SELECT p.lat, p.lon, min(p.city_id) AS city_id
FROM pairs p JOIN best b ON p.lat = b.lat AND p.lon = b.lon
WHERE p.d <= b.dmin * (1 + 1e-9)
GROUP BY p.lat, p.lon
"""

# Valid check-ins (repeats included) with their nearest city.
LOCATED_CHECKINS = f"""
SELECT v.*, c.city_id, c.name AS city_name, c.country_code, c.country_name,
       {HAVERSINE.format(lat1="v.lat", lon1="v.lon", lat2="c.lat", lon2="c.lon")} AS dist_km
FROM ({VALID_CHECKINS}) v
JOIN ({NEAREST_OF_POSITIONS}) n ON v.lat = n.lat AND v.lon = n.lon
JOIN cities c ON c.city_id = n.city_id
"""

CHECKIN_INGEST = f"SELECT DISTINCT * FROM ({VALID_CHECKINS})"

INVALID_CHECKINS = r"""
SELECT * FROM (
  SELECT checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon, category, subcategory,
    CASE WHEN NOT coalesce(regexp_full_match(utc_time, '\d{4}-\d{1,2}-\d{1,2} \d{1,2}:\d{1,2}:\d{1,2}'), false)
              OR try_strptime(utc_time, '%Y-%m-%d %H:%M:%S') IS NULL THEN 'bad_time'
         WHEN tz_offset_min IS NULL THEN 'no_offset'
         WHEN lat IS NULL OR lon IS NULL THEN 'no_position'
         WHEN NOT (lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180) THEN 'bad_position'
    END AS reason
  FROM checkins) WHERE reason IS NOT NULL
"""

CITY_INGEST = "SELECT * FROM cities WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"

CITY_UNIT_VECTORS = """
SELECT city_id, 6371.0 * cos(radians(lat)) * cos(radians(lon)) AS x,
       6371.0 * cos(radians(lat)) * sin(radians(lon)) AS y, 6371.0 * sin(radians(lat)) AS z
FROM cities WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180
"""

CHECKIN_CITY_ASSIGNMENT = f"""
SELECT checkin_id, user_id, session_id, city_id, city_name, country_code, country_name, dist_km
FROM ({LOCATED_CHECKINS})
"""

CHECKIN_PROFILE = f"""
SELECT count(DISTINCT user_id) AS n_users, count(DISTINCT checkin_id) AS n_checkins,
       count(DISTINCT session_id) AS n_sessions, count(DISTINCT country_code) AS n_countries,
       count(DISTINCT city_name) AS n_city_names
FROM ({LOCATED_CHECKINS})
"""

GEO_COVERAGE = f"""
SELECT count(DISTINCT country_code) AS n_countries, count(DISTINCT city_name) AS n_city_names,
       count(DISTINCT city_id) AS n_cities
FROM ({LOCATED_CHECKINS})
"""

CHECKIN_COLUMN_DISTINCT_COUNTS = """
SELECT 'checkin_id' AS column_name, count(DISTINCT checkin_id) AS n_distinct, count(*) - count(checkin_id) AS n_null FROM checkins
UNION ALL SELECT 'user_id', count(DISTINCT user_id), count(*) - count(user_id) FROM checkins
UNION ALL SELECT 'session_id', count(DISTINCT session_id), count(*) - count(session_id) FROM checkins
UNION ALL SELECT 'utc_time', count(DISTINCT utc_time), count(*) - count(utc_time) FROM checkins
UNION ALL SELECT 'tz_offset_min', count(DISTINCT tz_offset_min), count(*) - count(tz_offset_min) FROM checkins
UNION ALL SELECT 'lat', count(DISTINCT lat), count(*) - count(lat) FROM checkins
UNION ALL SELECT 'lon', count(DISTINCT lon), count(*) - count(lon) FROM checkins
UNION ALL SELECT 'category', count(DISTINCT category), count(*) - count(category) FROM checkins
UNION ALL SELECT 'subcategory', count(DISTINCT subcategory), count(*) - count(subcategory) FROM checkins
"""

SESSION_LENGTHS = f"""
SELECT session_id, min(user_id) AS user_id, count(*) AS n_checkins FROM ({VALID_CHECKINS}) GROUP BY session_id
"""

SESSION_LENGTH_HISTOGRAM = f"""
SELECT n_checkins, count(*) AS n_sessions, ln(count(*)) AS log_sessions
FROM ({SESSION_LENGTHS}) GROUP BY n_checkins
"""

_ANCHORED = f"""
SELECT v.*, a.alat AS anchor_lat, a.alon AS anchor_lon,
       {HAVERSINE.format(lat1="a.alat", lon1="a.alon", lat2="v.lat", lon2="v.lon")} AS km_from_anchor
FROM ({VALID_CHECKINS}) v JOIN (
  SELECT session_id, arg_min(lat, (utc_time, checkin_id, lat, lon)) AS alat,
         arg_min(lon, (utc_time, checkin_id, lat, lon)) AS alon
  FROM ({VALID_CHECKINS}) GROUP BY session_id) a USING (session_id)
"""

CHECKIN_ANCHOR_DISTANCES = f"""
SELECT checkin_id, session_id, utc_time, lat, lon, anchor_lat, anchor_lon, km_from_anchor FROM ({_ANCHORED})
"""

# Per session: smallest user, rows, anchor distance and time span.
SESSION_ANCHOR_STATS = f"""
SELECT session_id, min(user_id) AS user_id, count(*) AS n_checkins, sum(km_from_anchor) AS distance_km,
       min(utc_time) AS first_utc, max(utc_time) AS last_utc
FROM ({_ANCHORED}) GROUP BY session_id
"""

_STEPPED = f"""
SELECT *, {HAVERSINE.format(lat1="plat", lon1="plon", lat2="lat", lon2="lon")} AS step_km,
       date_diff('second', pt, utc_time) AS step_s
FROM (SELECT *, lag(lat) OVER w AS plat, lag(lon) OVER w AS plon, lag(utc_time) OVER w AS pt
      FROM ({VALID_CHECKINS}) WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, checkin_id, lat, lon))
"""

CHECKIN_STEP_DISTANCES = f"SELECT checkin_id, session_id, utc_time, step_km, step_s FROM ({_STEPPED})"

SESSION_PATH_STATS = f"""
SELECT session_id, min(user_id) AS user_id, count(*) AS n_checkins, coalesce(sum(step_km), 0) AS distance_km
FROM ({_STEPPED}) GROUP BY session_id
"""

SESSION_DISTANCE_REPORT = f"SELECT session_id, n_checkins, distance_km FROM ({SESSION_ANCHOR_STATS}) WHERE n_checkins >= 4"

SESSION_PATH_DISTANCE_REPORT = f"SELECT session_id, n_checkins, distance_km FROM ({SESSION_PATH_STATS}) WHERE n_checkins >= 4"

TOP_SESSIONS = f"""
SELECT CAST(row_number() OVER (ORDER BY distance_km DESC, session_id) AS INTEGER) AS session_rank,
       session_id, user_id, n_checkins, distance_km
FROM ({SESSION_ANCHOR_STATS}) WHERE distance_km >= 50.0
ORDER BY distance_km DESC, session_id LIMIT 100
"""

SESSIONS_OVER_50KM = f"""
SELECT session_id, n_checkins, distance_km, first_utc, last_utc FROM ({SESSION_ANCHOR_STATS}) WHERE distance_km >= 50.0
"""

LONGEST_SESSIONS_BY_PATH = f"""
SELECT CAST(row_number() OVER (ORDER BY distance_km DESC, session_id) AS INTEGER) AS session_rank,
       session_id, n_checkins, distance_km
FROM ({SESSION_PATH_STATS}) WHERE distance_km >= 50.0
ORDER BY distance_km DESC, session_id LIMIT 100
"""

LONGEST_SESSIONS_EXPORT = f"""
SELECT v.checkin_id, v.user_id, v.session_id, strftime(v.local_time, '%Y-%m-%d %H:%M:%S') AS time,
       v.lat, v.lon, v.category, v.subcategory, t.session_rank
FROM ({VALID_CHECKINS}) v JOIN ({TOP_SESSIONS}) t USING (session_id)
"""

CITY_CHECKIN_COUNTS = f"""
SELECT city_id, any_value(city_name) AS city_name, any_value(country_code) AS country_code,
       count(*) AS n_checkins, count(DISTINCT user_id) AS n_users, count(DISTINCT session_id) AS n_sessions
FROM ({LOCATED_CHECKINS}) GROUP BY city_id
"""

CHECKINS_FAR_FROM_CITIES = f"""
SELECT checkin_id, user_id, lat, lon, city_id, dist_km
FROM (SELECT DISTINCT * FROM ({LOCATED_CHECKINS})) WHERE dist_km > 100
"""

COUNTRY_MONTHLY_CHECKINS = f"""
SELECT country_code, CAST(date_trunc('month', local_time) AS DATE) AS month, count(*) AS n_checkins,
       count(DISTINCT user_id) AS n_users, count(DISTINCT session_id) AS n_sessions
FROM ({LOCATED_CHECKINS}) GROUP BY ALL
"""

SESSION_LENGTHS_OVER_TIME = f"""
SELECT floor(date_diff('second', min(utc_time), max(utc_time)) / 3600)::BIGINT AS hours, count(*) AS n
FROM ({VALID_CHECKINS}) GROUP BY session_id
"""

SESSION_DURATION_HISTOGRAM = f"""
SELECT hours, count(*) AS n_sessions, avg(n) AS mean_checkins FROM ({SESSION_LENGTHS_OVER_TIME}) GROUP BY hours
"""

LOCAL_HOUR_CATEGORY_PROFILE = f"""
WITH c AS (SELECT category, CAST(hour(local_time) AS INTEGER) AS hour, count(DISTINCT checkin_id) AS n_checkins
           FROM ({VALID_CHECKINS}) GROUP BY ALL)
SELECT category, hour, n_checkins, n_checkins / sum(n_checkins) OVER (PARTITION BY category) AS share FROM c
"""

CATEGORY_TRANSITIONS = f"""
WITH t AS (SELECT lag(category) OVER w AS from_category, category AS to_category,
                  row_number() OVER w AS rn
           FROM (SELECT DISTINCT * FROM ({VALID_CHECKINS}))
           WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, checkin_id, category NULLS FIRST)),
c AS (SELECT from_category, to_category, count(*) AS n_transitions FROM t WHERE rn > 1 GROUP BY ALL)
SELECT *, n_transitions / sum(n_transitions) OVER (PARTITION BY from_category) AS probability FROM c
"""

SESSION_DWELL_TIMES = f"""
WITH t AS (SELECT session_id, category,
                  date_diff('second', utc_time, lead(utc_time) OVER w) AS gap
           FROM (SELECT DISTINCT * FROM ({VALID_CHECKINS}))
           WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, checkin_id, category NULLS FIRST))
SELECT session_id, category, count(*) AS n_checkins, count(gap) AS n_timed,
       sum(gap) AS dwell_seconds, sum(gap) / count(gap) AS mean_dwell_seconds
FROM t GROUP BY ALL
"""

CITY_TRANSITIONS = f"""
WITH l AS (SELECT DISTINCT * FROM ({LOCATED_CHECKINS})),
t AS (SELECT lag(city_id) OVER w AS from_city_id, city_id AS to_city_id,
             lag(country_code) OVER w AS from_country, country_code AS to_country, user_id
      FROM l WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, checkin_id, city_id))
SELECT from_city_id, to_city_id, any_value(from_country) AS from_country, any_value(to_country) AS to_country,
       count(*) AS n_moves, count(DISTINCT user_id) AS n_users
FROM t WHERE from_city_id IS NOT NULL AND from_city_id <> to_city_id GROUP BY from_city_id, to_city_id
"""

USER_HOME_CITY = f"""
WITH d AS (SELECT DISTINCT user_id, checkin_id, city_id, city_name, country_code FROM ({LOCATED_CHECKINS})),
per_city AS (SELECT user_id, city_id, any_value(city_name) AS city_name, any_value(country_code) AS country_code,
                    count(DISTINCT checkin_id) AS n_home FROM d GROUP BY user_id, city_id),
tot AS (SELECT user_id, count(DISTINCT checkin_id) AS n_total FROM d GROUP BY user_id),
ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY n_home DESC, city_id) AS rn FROM per_city)
SELECT r.user_id, r.city_id, r.city_name, r.country_code, r.n_home, t.n_total, r.n_home / t.n_total AS home_share
FROM ranked r JOIN tot t USING (user_id) WHERE rn = 1
"""

LONGEST_SESSION_PER_USER = f"""
SELECT user_id, session_id, n_checkins, distance_km, n_sessions FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY distance_km DESC, session_id) AS rn,
         count(*) OVER (PARTITION BY user_id) AS n_sessions
  FROM ({SESSION_ANCHOR_STATS})) WHERE rn = 1
"""

SESSIONS_BY_TIME_GAP = f"""
WITH d AS (SELECT DISTINCT * FROM ({VALID_CHECKINS})),
f AS (SELECT *, CASE WHEN lag(utc_time) OVER w IS NULL
                       OR date_diff('second', lag(utc_time) OVER w, utc_time) > 21600 THEN 1 ELSE 0 END AS new_session
      FROM d WINDOW w AS (PARTITION BY user_id ORDER BY utc_time, checkin_id)),
g AS (SELECT *, sum(new_session) OVER (PARTITION BY user_id ORDER BY utc_time
                                       RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS gap_session_no FROM f)
SELECT user_id, CAST(gap_session_no AS INTEGER) AS gap_session_no, min(utc_time) AS start_utc, max(utc_time) AS end_utc,
       count(*) AS n_checkins, count(DISTINCT session_id) AS n_given_sessions
FROM g GROUP BY user_id, gap_session_no
"""

USER_ACTIVITY_SUMMARY = f"""
WITH u AS (SELECT user_id, count(*) AS n_checkins, count(DISTINCT checkin_id) AS n_distinct_checkins,
                  count(DISTINCT session_id) AS n_sessions, min(utc_time) AS first_utc, max(utc_time) AS last_utc,
                  count(DISTINCT country_code) AS n_countries
           FROM ({LOCATED_CHECKINS}) GROUP BY user_id),
k AS (SELECT user_id, sum(distance_km) AS total_km FROM ({SESSION_ANCHOR_STATS}) GROUP BY user_id)
SELECT u.*, coalesce(k.total_km, 0) AS total_km FROM u LEFT JOIN k USING (user_id)
"""

SESSION_SUMMARY = f"""
WITH a AS ({SESSION_ANCHOR_STATS}), p AS ({SESSION_PATH_STATS}),
f AS (SELECT session_id, arg_min(local_time, (utc_time, checkin_id, local_time)) AS first_local,
             arg_max(local_time, (utc_time, checkin_id, local_time)) AS last_local
      FROM ({VALID_CHECKINS}) GROUP BY session_id),
c AS (SELECT session_id, count(DISTINCT country_code) AS n_countries FROM ({LOCATED_CHECKINS}) GROUP BY session_id)
SELECT a.session_id, a.user_id, a.n_checkins, f.first_local, f.last_local,
       date_diff('second', a.first_utc, a.last_utc) AS duration_s, a.distance_km AS anchor_km,
       p.distance_km AS path_km, c.n_countries
FROM a JOIN p USING (session_id) JOIN f USING (session_id) JOIN c USING (session_id)
"""

TOP_SESSIONS_PER_COUNTRY = f"""
WITH a AS (SELECT session_id, count(*) AS n_checkins, sum(km_from_anchor) AS distance_km,
                  any_value(anchor_lat) AS alat, any_value(anchor_lon) AS alon
           FROM ({_ANCHORED}) GROUP BY session_id),
r AS (SELECT c.country_code, a.session_id, a.n_checkins, a.distance_km,
             row_number() OVER (PARTITION BY c.country_code ORDER BY a.distance_km DESC, a.session_id) AS session_rank
      FROM a JOIN ({NEAREST_OF_POSITIONS}) n ON a.alat = n.lat AND a.alon = n.lon JOIN cities c ON c.city_id = n.city_id)
SELECT country_code, CAST(session_rank AS INTEGER) AS session_rank, session_id, n_checkins, distance_km
FROM r WHERE session_rank <= 3
"""

CROSS_BORDER_SESSIONS = f"""
WITH l AS ({LOCATED_CHECKINS}),
o AS (SELECT session_id, country_code, utc_time, checkin_id,
             row_number() OVER w AS rn, lag(country_code) OVER w AS prev
      FROM l WINDOW w AS (PARTITION BY session_id ORDER BY utc_time, checkin_id, country_code)),
e AS (SELECT session_id, list(country_code ORDER BY utc_time, checkin_id, country_code) AS countries
      FROM o WHERE rn = 1 OR prev IS DISTINCT FROM country_code GROUP BY session_id),
s AS (SELECT session_id, min(user_id) AS user_id, count(*) AS n_checkins, count(DISTINCT country_code) AS n_countries
      FROM l GROUP BY session_id)
SELECT s.session_id, s.user_id, s.n_checkins, s.n_countries, e.countries FROM s JOIN e USING (session_id) WHERE s.n_countries >= 2
"""

CHECKIN_DAILY_ACTIVITY = f"""
WITH d AS (SELECT country_code, CAST(local_time AS DATE) AS local_date, count(DISTINCT checkin_id) AS n
           FROM (SELECT DISTINCT * FROM ({LOCATED_CHECKINS})) GROUP BY ALL),
span AS (SELECT country_code, min(local_date) AS d0, max(local_date) AS d1 FROM d GROUP BY country_code),
days AS (SELECT country_code, CAST(unnest(generate_series(d0, d1, INTERVAL 1 DAY)) AS DATE) AS local_date FROM span),
f AS (SELECT days.country_code, days.local_date, coalesce(d.n, 0) AS n_checkins FROM days LEFT JOIN d USING (country_code, local_date))
SELECT *, sum(n_checkins) OVER (PARTITION BY country_code ORDER BY local_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) / 7.0 AS mean_7d
FROM f
"""

USER_RADIUS_OF_GYRATION = f"""
WITH v AS (SELECT user_id, lat, lon, cos(radians(lat)) * cos(radians(lon)) AS ux,
                  cos(radians(lat)) * sin(radians(lon)) AS uy, sin(radians(lat)) AS uz FROM ({VALID_CHECKINS})),
c AS (SELECT user_id, count(*) AS n_checkins, avg(ux) AS mx, avg(uy) AS my, avg(uz) AS mz FROM v GROUP BY user_id),
c2 AS (SELECT *, sqrt(mx * mx + my * my + mz * mz) AS norm FROM c),
c3 AS (SELECT *, CASE WHEN norm >= 1e-12 THEN degrees(asin(mz / norm)) END AS clat,
              CASE WHEN norm >= 1e-12 THEN degrees(atan2(my, mx)) END AS clon0 FROM c2),
c4 AS (SELECT *, CASE WHEN clon0 <= -180 THEN clon0 + 360 ELSE clon0 END AS clon FROM c3)
SELECT c4.user_id, any_value(c4.n_checkins) AS n_checkins, any_value(clat) AS centre_lat, any_value(clon) AS centre_lon,
       CASE WHEN any_value(norm) >= 1e-12
            THEN sqrt(avg(pow({HAVERSINE.format(lat1="v.lat", lon1="v.lon", lat2="c4.clat", lon2="c4.clon")}, 2))) END AS radius_km
FROM c4 JOIN v USING (user_id) GROUP BY c4.user_id
"""

CHECKIN_DUPLICATES_REPORT = """
WITH v AS (SELECT checkin_id, user_id, session_id, utc_time, tz_offset_min, lat, lon, category, subcategory, count(*) AS n
           FROM checkins GROUP BY ALL),
p AS (SELECT checkin_id, sum(n) AS n_rows, count(*) AS n_versions,
             list_sort(list_filter([
               CASE WHEN count(DISTINCT category) + max(CASE WHEN category IS NULL THEN 1 ELSE 0 END) > 1 THEN 'category' END,
               CASE WHEN count(DISTINCT lat) + max(CASE WHEN lat IS NULL THEN 1 ELSE 0 END) > 1 THEN 'lat' END,
               CASE WHEN count(DISTINCT lon) + max(CASE WHEN lon IS NULL THEN 1 ELSE 0 END) > 1 THEN 'lon' END,
               CASE WHEN count(DISTINCT session_id) + max(CASE WHEN session_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'session_id' END,
               CASE WHEN count(DISTINCT subcategory) + max(CASE WHEN subcategory IS NULL THEN 1 ELSE 0 END) > 1 THEN 'subcategory' END,
               CASE WHEN count(DISTINCT tz_offset_min) + max(CASE WHEN tz_offset_min IS NULL THEN 1 ELSE 0 END) > 1 THEN 'tz_offset_min' END,
               CASE WHEN count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) > 1 THEN 'user_id' END,
               CASE WHEN count(DISTINCT utc_time) + max(CASE WHEN utc_time IS NULL THEN 1 ELSE 0 END) > 1 THEN 'utc_time' END
             ], lambda x: x IS NOT NULL)) AS differing_columns
      FROM v GROUP BY checkin_id)
SELECT checkin_id, n_rows, n_versions, n_versions > 1 AS conflicting, differing_columns FROM p WHERE n_rows > 1
"""
