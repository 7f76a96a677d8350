"""Reference SQL (DuckDB dialect) for the post jobs, over the raw tables
registered as views under their own names (``posts``, ``positive_words``,
``negative_words``). Tokens are runs of ASCII letters, lower-cased, which is the
same as folding A-Z and taking runs of a-z."""

from trailmix.plans.checkin_sql import HAVERSINE

LEXICON_INGEST = """
SELECT word, bool_or(p) AS is_pos, bool_or(n) AS is_neg FROM (
  SELECT word, true AS p, false AS n FROM positive_words WHERE word <> '' AND NOT starts_with(word, ';')
  UNION ALL
  SELECT word, false, true FROM negative_words WHERE word <> '' AND NOT starts_with(word, ';')) GROUP BY word
"""

DISTINCT_POSTS = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY post_id) AS _rn FROM posts) WHERE _rn = 1"

POST_INGEST = f"SELECT * EXCLUDE (_rn) FROM ({DISTINCT_POSTS})"

POST_TOKENS = f"""
SELECT post_id, tokens, CAST(len(tokens) AS INTEGER) AS n_tokens FROM (
  SELECT post_id, list_transform(regexp_extract_all(coalesce(text, ''), '[A-Za-z]+'), lambda x: lower(x)) AS tokens
  FROM ({DISTINCT_POSTS}))
"""

POST_POLARITY = f"""
WITH t AS (SELECT post_id, unnest(tokens) AS word FROM ({POST_TOKENS})),
h AS (SELECT t.post_id, sum(CASE WHEN l.is_pos THEN 1 ELSE 0 END) AS n_pos,
             sum(CASE WHEN l.is_neg THEN 1 ELSE 0 END) AS n_neg
      FROM t JOIN ({LEXICON_INGEST}) l USING (word) GROUP BY t.post_id)
SELECT p.post_id, CAST(coalesce(n_pos, 0) AS INTEGER) AS n_pos, CAST(coalesce(n_neg, 0) AS INTEGER) AS n_neg,
       CAST(sign(coalesce(n_pos, 0) - coalesce(n_neg, 0)) AS INTEGER) AS polarity
FROM ({POST_TOKENS}) p LEFT JOIN h USING (post_id)
"""

US_CITY_ENGLISH_POSTS = """
SELECT post_id, epoch_ms, utc_offset_s, country, place_type, place_name, lang, text FROM posts
WHERE country = 'United States' AND place_type = 'city' AND lang = 'en'
"""

# Kept rows (repeats counted each time) with polarity and local weekday.
SCORED_KEPT = f"""
SELECT k.*, pp.polarity,
       CAST(((floor((k.epoch_ms + 1000 * k.utc_offset_s) / 86400000) + 3) % 7 + 7) % 7 AS INTEGER) AS weekday
FROM posts k JOIN ({POST_POLARITY}) pp USING (post_id)
WHERE k.country = 'United States' AND k.place_type = 'city' AND k.lang = 'en' AND k.utc_offset_s IS NOT NULL
"""

SCORED_KEPT_ONCE = f"""
SELECT * EXCLUDE (_rn) FROM (SELECT *, row_number() OVER (PARTITION BY post_id) AS _rn FROM ({SCORED_KEPT})) WHERE _rn = 1
"""

_DAY_NAME = "['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][weekday + 1]"

SENTIMENT_REPORT = f"""
SELECT split_part(place_name, ',', 1) AS city, place_name, weekday, {_DAY_NAME} AS weekday_name,
       CAST(sum(polarity) AS BIGINT) AS sentiment
FROM ({SCORED_KEPT}) GROUP BY place_name, weekday ORDER BY city, weekday, place_name
"""

CITY_WEEKDAY_SENTIMENT_COUNTS = f"""
SELECT split_part(place_name, ',', 1) AS city, place_name, weekday, CAST(sum(polarity) AS BIGINT) AS sentiment,
       count(*) AS n_posts, count(*) FILTER (WHERE polarity = 1) AS n_positive,
       count(*) FILTER (WHERE polarity = -1) AS n_negative, count(*) FILTER (WHERE polarity = 0) AS n_neutral
FROM ({SCORED_KEPT}) GROUP BY place_name, weekday
"""

CITY_SENTIMENT_SUMMARY = f"""
SELECT split_part(place_name, ',', 1) AS city, place_name, n_posts, sentiment, sentiment / n_posts AS mean_polarity,
       CAST(dense_rank() OVER (ORDER BY sentiment DESC) AS INTEGER) AS rank_by_sentiment
FROM (SELECT place_name, count(*) AS n_posts, CAST(sum(polarity) AS BIGINT) AS sentiment
      FROM ({SCORED_KEPT_ONCE}) GROUP BY place_name)
"""

STATE_WEEKDAY_SENTIMENT = f"""
SELECT CASE WHEN contains(place_name, ',') THEN trim(string_split(place_name, ',')[-1]) END AS state, weekday,
       count(*) AS n_posts, CAST(sum(polarity) AS BIGINT) AS sentiment
FROM ({SCORED_KEPT}) GROUP BY ALL
"""

CITY_DAILY_SENTIMENT_TREND = f"""
WITH d AS (SELECT place_name, CAST(to_timestamp((epoch_ms + 1000 * utc_offset_s) / 1000.0) AT TIME ZONE 'UTC' AS DATE) AS local_date,
                  count(*) AS n_posts, CAST(sum(polarity) AS BIGINT) AS sentiment
           FROM ({SCORED_KEPT_ONCE}) GROUP BY ALL)
SELECT *, CAST(sum(sentiment) OVER (PARTITION BY place_name ORDER BY local_date
                                    RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS BIGINT) AS sentiment_7d
FROM d
"""

POST_LOCAL_CALENDAR = f"""
SELECT post_id, weekday, CASE WHEN weekday IS NOT NULL THEN {_DAY_NAME} END AS weekday_name,
       CAST(make_timestamp(local_ms * 1000) AS DATE) AS local_date, CAST(hour(make_timestamp(local_ms * 1000)) AS INTEGER) AS local_hour
FROM (SELECT post_id, epoch_ms + 1000 * utc_offset_s AS local_ms,
             CAST(((floor((epoch_ms + 1000 * utc_offset_s) / 86400000) + 3) % 7 + 7) % 7 AS INTEGER) AS weekday
      FROM ({DISTINCT_POSTS}))
"""

_KEPT_TOKENS = f"""
SELECT p.post_id, p.place_name, unnest(t.tokens) AS word
FROM (SELECT * FROM ({SCORED_KEPT_ONCE})) p JOIN ({POST_TOKENS}) t USING (post_id)
"""

POST_WORD_FREQUENCIES = f"""
SELECT word, count(*) AS n_occurrences, count(DISTINCT post_id) AS n_posts FROM ({_KEPT_TOKENS}) GROUP BY word
"""

LEXICON_WORD_HITS = f"""
SELECT l.word, l.is_pos, l.is_neg, f.n_occurrences AS n_hits, f.n_posts
FROM ({POST_WORD_FREQUENCIES}) f JOIN ({LEXICON_INGEST}) l USING (word)
"""

TOP_WORDS_PER_CITY = f"""
SELECT place_name, CAST(word_rank AS INTEGER) AS word_rank, word, n_occurrences FROM (
  SELECT place_name, word, count(*) AS n_occurrences,
         row_number() OVER (PARTITION BY place_name ORDER BY count(*) DESC, word) AS word_rank
  FROM ({_KEPT_TOKENS}) GROUP BY place_name, word) WHERE word_rank <= 10
"""

LEXICON_ENTRY_AUDIT = """
WITH e AS (SELECT 'positive' AS list, word FROM positive_words WHERE word <> '' AND NOT starts_with(word, ';')
           UNION ALL SELECT 'negative', word FROM negative_words WHERE word <> '' AND NOT starts_with(word, ';')),
per AS (SELECT list, word, count(*) AS n_lines FROM e GROUP BY ALL)
SELECT list, word, n_lines, regexp_full_match(word, '[a-z]+') AS matchable,
       count(*) OVER (PARTITION BY word) > 1 AS on_both
FROM per
"""

# Posts with a shared, in-range position and their nearest valid city (brute
# force over every city; ties within 1e-9 relative go to the lowest city_id).
POST_GEO_NEAREST_CITY = f"""
WITH p AS (SELECT DISTINCT post_id, place_name, place_type, country_code, lat, lon FROM posts
           WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
vc AS (SELECT * FROM cities WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pos AS (SELECT DISTINCT lat, lon FROM p),
pairs AS (SELECT p.lat, p.lon, c.city_id, {HAVERSINE.format(lat1="p.lat", lon1="p.lon", lat2="c.lat", lon2="c.lon")} AS d
           FROM pos p CROSS JOIN vc c),
best AS (SELECT lat, lon, min(d) AS dmin FROM pairs GROUP BY lat, lon),
n AS (SELECT p.lat, p.lon, min(p.city_id) AS city_id FROM pairs p JOIN best b ON p.lat = b.lat AND p.lon = b.lon
      WHERE p.d <= b.dmin * (1 + 1e-9) GROUP BY p.lat, p.lon)
SELECT p.post_id, p.place_name, p.place_type, p.country_code AS post_country_code, p.lat, p.lon,
       c.city_id, c.name AS city_name, c.country_code AS city_country_code,
       {HAVERSINE.format(lat1="p.lat", lon1="p.lon", lat2="c.lat", lon2="c.lon")} AS dist_km,
       split_part(p.place_name, ',', 1) = c.name AS name_matches,
       p.country_code = c.country_code AS country_matches
FROM p JOIN n ON p.lat = n.lat AND p.lon = n.lon JOIN cities c ON c.city_id = n.city_id
"""

