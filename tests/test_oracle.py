"""Every job with reference SQL returns what the SQL returns, on the small
scale and on the copy with nulls, repeated rows and repeated keys."""

import pytest

from trailmix.plans import checkin_jobs as cj
from trailmix.plans import checkin_sql as cs
from trailmix.plans import post_jobs as pj
from trailmix.plans import post_sql as ps
from trailmix.plans import text_jobs as tj

from .compare import assert_same, duck

PAIRS = {
    "checkin_ingest": (cj.checkin_ingest, cs.CHECKIN_INGEST),
    "invalid_checkins": (cj.invalid_checkins, cs.INVALID_CHECKINS),
    "city_ingest": (cj.city_ingest, cs.CITY_INGEST),
    "city_unit_vectors": (cj.city_unit_vectors, cs.CITY_UNIT_VECTORS),
    "checkin_city_assignment": (cj.checkin_city_assignment, cs.CHECKIN_CITY_ASSIGNMENT),
    "checkin_profile": (cj.checkin_profile, cs.CHECKIN_PROFILE),
    "geo_coverage": (cj.geo_coverage, cs.GEO_COVERAGE),
    "checkin_column_distinct_counts": (cj.checkin_column_distinct_counts, cs.CHECKIN_COLUMN_DISTINCT_COUNTS),
    "city_checkin_counts": (cj.city_checkin_counts, cs.CITY_CHECKIN_COUNTS),
    "checkins_far_from_cities": (cj.checkins_far_from_cities, cs.CHECKINS_FAR_FROM_CITIES),
    "country_monthly_checkins": (cj.country_monthly_checkins, cs.COUNTRY_MONTHLY_CHECKINS),
    "local_hour_category_profile": (cj.local_hour_category_profile, cs.LOCAL_HOUR_CATEGORY_PROFILE),
    "session_lengths": (cj.session_lengths, cs.SESSION_LENGTHS),
    "session_length_histogram": (cj.session_length_histogram, cs.SESSION_LENGTH_HISTOGRAM),
    "checkin_anchor_distances": (cj.checkin_anchor_distances, cs.CHECKIN_ANCHOR_DISTANCES),
    "session_distance_report": (cj.session_distance_report, cs.SESSION_DISTANCE_REPORT),
    "top_sessions": (cj.top_sessions, cs.TOP_SESSIONS),
    "sessions_over_50km": (cj.sessions_over_50km, cs.SESSIONS_OVER_50KM),
    "longest_sessions_export": (cj.longest_sessions_export, cs.LONGEST_SESSIONS_EXPORT),
    "session_duration_histogram": (cj.session_duration_histogram, cs.SESSION_DURATION_HISTOGRAM),
    "longest_session_per_user": (cj.longest_session_per_user, cs.LONGEST_SESSION_PER_USER),
    "user_home_city": (cj.user_home_city, cs.USER_HOME_CITY),
    "category_transitions": (cj.category_transitions, cs.CATEGORY_TRANSITIONS),
    "city_transitions": (cj.city_transitions, cs.CITY_TRANSITIONS),
    "session_dwell_times": (cj.session_dwell_times, cs.SESSION_DWELL_TIMES),
    "sessions_by_time_gap": (cj.sessions_by_time_gap, cs.SESSIONS_BY_TIME_GAP),
    "user_activity_summary": (cj.user_activity_summary, cs.USER_ACTIVITY_SUMMARY),
    "top_sessions_per_country": (cj.top_sessions_per_country, cs.TOP_SESSIONS_PER_COUNTRY),
    "cross_border_sessions": (cj.cross_border_sessions, cs.CROSS_BORDER_SESSIONS),
    "checkin_daily_activity": (cj.checkin_daily_activity, cs.CHECKIN_DAILY_ACTIVITY),
    "user_radius_of_gyration": (cj.user_radius_of_gyration, cs.USER_RADIUS_OF_GYRATION),
    "checkin_duplicates_report": (cj.checkin_duplicates_report, cs.CHECKIN_DUPLICATES_REPORT),
    "post_ingest": (pj.post_ingest, ps.POST_INGEST),
    "lexicon_ingest": (pj.lexicon_ingest, ps.LEXICON_INGEST),
    "lexicon_entry_audit": (pj.lexicon_entry_audit, ps.LEXICON_ENTRY_AUDIT),
    "us_city_english_posts": (pj.us_city_english_posts, ps.US_CITY_ENGLISH_POSTS),
    "post_tokens": (pj.post_tokens, ps.POST_TOKENS),
    "post_polarity": (pj.post_polarity, ps.POST_POLARITY),
    "post_local_calendar": (pj.post_local_calendar, ps.POST_LOCAL_CALENDAR),
    "sentiment_report": (pj.sentiment_report, ps.SENTIMENT_REPORT),
    "city_weekday_sentiment_counts": (pj.city_weekday_sentiment_counts, ps.CITY_WEEKDAY_SENTIMENT_COUNTS),
    "city_sentiment_summary": (pj.city_sentiment_summary, ps.CITY_SENTIMENT_SUMMARY),
    "state_weekday_sentiment": (pj.state_weekday_sentiment, ps.STATE_WEEKDAY_SENTIMENT),
    "city_daily_sentiment_trend": (pj.city_daily_sentiment_trend, ps.CITY_DAILY_SENTIMENT_TREND),
    "post_word_frequencies": (pj.post_word_frequencies, ps.POST_WORD_FREQUENCIES),
    "lexicon_word_hits": (pj.lexicon_word_hits, ps.LEXICON_WORD_HITS),
    "top_words_per_city": (pj.top_words_per_city, ps.TOP_WORDS_PER_CITY),
    "post_geo_nearest_city": (pj.post_geo_nearest_city, ps.POST_GEO_NEAREST_CITY),
    "word_count": (tj.word_count, tj.WORD_COUNT_SQL),
    "top_words": (tj.top_words, tj.TOP_WORDS_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    job, sql = PAIRS[name]
    folder = f"{data_dir}/{scale}"
    got = job(spark, folder).toPandas()
    expected = duck(folder).execute(sql).df()
    assert_same(got, expected)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_step_and_path_distances(spark, data_dir, scale):
    """Rows tied on (utc_time, checkin_id) are visited in position order."""
    folder = f"{data_dir}/{scale}"
    con = duck(folder)
    for job, sql in [
        (cj.checkin_step_distances, cs.CHECKIN_STEP_DISTANCES),
        (cj.session_path_distance_report, cs.SESSION_PATH_DISTANCE_REPORT),
        (cj.session_summary, cs.SESSION_SUMMARY),
    ]:
        assert_same(job(spark, folder).toPandas(), con.execute(sql).df())


def test_trajectories_hold_every_row_in_order(spark, data_dir):
    from pyspark.sql import functions as F

    folder = f"{data_dir}/odd"
    traj = cj.session_trajectories(spark, folder)
    assert traj.filter(F.size("members") != F.col("n_checkins")).count() == 0
    total = traj.agg(F.sum("n_checkins")).first()[0]
    assert total == cj.valid_rows(spark, folder).count()
    keys = traj.select(F.transform("members", lambda m: F.struct(m["utc_time"], m["checkin_id"])).alias("k"))
    assert keys.filter(F.col("k") != F.array_sort("k")).count() == 0


def test_approximate_reports_within_bounds(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    con = duck(folder)
    est = cj.approx_distinct_users_per_country(spark, folder).toPandas().set_index("country_code")
    exact = con.execute(f"SELECT country_code, count(DISTINCT user_id) AS n FROM ({cs.LOCATED_CHECKINS}) GROUP BY 1").df().set_index("country_code")
    j = exact.join(est)
    small = j.n < 100
    assert (j[small].n == j[small].n_users_est).all()
    assert ((j[~small].n_users_est - j[~small].n).abs() <= 0.05 * j[~small].n).all()
    freq = tj.approx_frequent_words(spark, folder).toPandas().set_index("word")
    counts = con.execute(tj.WORD_COUNT_SQL).df().set_index("word")["count"]
    n = counts.sum()
    assert set(counts[counts >= 0.001 * n].index) <= set(freq.index)
    assert (counts.loc[freq.index] >= 0.0005 * n).all()


def test_sample_is_about_one_percent_and_distinct(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    s = cj.checkin_sample_by_country(spark, folder).toPandas()
    n = cj.clean_rows(spark, folder).count()
    assert abs(len(s) - 0.01 * n) <= 4 * (0.0099 * n) ** 0.5 + 1
    assert not s.duplicated().any()
