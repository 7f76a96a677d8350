"""Reference SQL (DuckDB dialect) for the streaming jobs: once the whole input
has streamed through, each job's table equals these batch queries."""

from trailmix.plans import checkin_sql as cs
from trailmix.plans import post_sql as ps
from trailmix.plans import text_jobs as tj

CHECKIN_STREAM_INGEST = cs.CHECKIN_INGEST
POST_STREAM_DEDUP = ps.POST_INGEST
STREAMING_WORD_COUNT = tj.WORD_COUNT_SQL
STREAMING_SESSION_LENGTHS = cs.SESSION_LENGTHS
STREAMING_SESSION_LENGTH_HISTOGRAM = cs.SESSION_LENGTH_HISTOGRAM
STREAMING_SENTIMENT_REPORT = ps.SENTIMENT_REPORT
STREAMING_SESSION_DISTANCE = f"SELECT session_id, n_checkins, distance_km FROM ({cs.SESSION_ANCHOR_STATS})"
STREAMING_TOP_SESSIONS = cs.TOP_SESSIONS

STREAMING_HOURLY_COUNTRY_CHECKINS = f"""
SELECT country_code, date_trunc('hour', utc_time) AS window_start,
       count(DISTINCT checkin_id) AS n_checkins, count(DISTINCT user_id) AS n_users
FROM ({cs.LOCATED_CHECKINS}) GROUP BY ALL
"""

STREAMING_DAILY_CITY_SENTIMENT = f"""
SELECT place_name, make_timestamp(CAST(floor(epoch_ms / 86400000) AS BIGINT) * 86400000000) AS window_start,
       count(*) AS n_posts, CAST(sum(polarity) AS BIGINT) AS sentiment
FROM ({ps.SCORED_KEPT_ONCE}) GROUP BY ALL
"""
