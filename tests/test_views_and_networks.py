"""Jobs over networks, sketches and SQL views, against plain computations on the small tables."""

from collections import defaultdict

import numpy as np
import pytest

from trailmix.plans import checkin_jobs as cj
from trailmix.plans import checkin_sql as cs
from trailmix.plans import post_jobs as pj

from .compare import assert_same, duck


@pytest.fixture(params=["odd", "sf0.001"])
def folder(data_dir, request):
    return f"{data_dir}/{request.param}"


def test_written_tables_answer_sql(spark, data_dir):
    """Every view that the ingest jobs register can be queried by name."""
    folder = f"{data_dir}/odd"
    jobs = {"checkins_clean": cj.checkin_ingest, "cities_clean": cj.city_ingest, "checkins_located": cj.checkin_city_assignment, "posts_clean": pj.post_ingest, "lexicon": pj.lexicon_ingest}
    for view, job in jobs.items():
        want = job(spark, folder)
        assert spark.sql(f"SELECT * FROM {view}").exceptAll(want).count() == 0 and spark.table(view).count() == want.count() > 0
    busiest = spark.sql("SELECT city_id, count(DISTINCT checkin_id) AS n FROM checkins_located JOIN cities_clean USING (city_id) GROUP BY city_id ORDER BY n DESC, city_id LIMIT 5")
    want = duck(folder).execute(f"SELECT city_id, count(DISTINCT checkin_id) AS n FROM ({cs.LOCATED_CHECKINS}) GROUP BY city_id ORDER BY n DESC, city_id LIMIT 5").fetchall()
    assert list(map(tuple, busiest.collect())) == want


def test_longest_sessions_by_path(spark, folder):
    assert_same(cj.longest_sessions_by_path(spark, folder).toPandas(), duck(folder).execute(cs.LONGEST_SESSIONS_BY_PATH).df())


def test_distance_quantiles_are_exact_for_few_sessions(spark, folder):
    rows = duck(folder).execute(f"SELECT session_id, country_code, utc_time, checkin_id FROM ({cs.LOCATED_CHECKINS}) ORDER BY utc_time, checkin_id").fetchall()
    first = {}
    for session, country, *_ in rows:
        first.setdefault(session, country)
    km = {r.session_id: r.anchor_km for r in cj.anchor_stats(spark, folder).collect()}
    by_country = defaultdict(list)
    for session, country in first.items():
        by_country[country].append(km[session])
    got = {r.country_code: tuple(r)[1:] for r in cj.approx_session_distance_quantiles(spark, folder).collect()}
    assert {c: r[0] for c, r in got.items()} == {c: len(v) for c, v in by_country.items()}
    for country, values in by_country.items():
        values.sort()
        assert got[country][1:] == pytest.approx([values[max(int(np.ceil(q * len(values))) - 1, 0)] for q in (0.5, 0.9, 0.99)], abs=1e-6)


def test_vocabulary_sizes_are_close(spark, folder):
    words, posts = defaultdict(set), defaultdict(set)
    for r in pj._kept_tokens(spark, folder).collect():
        words[r.place_name].add(r.word)
    for r in pj.se.kept_posts(pj.posts(spark, folder)).select("place_name", "post_id").collect():
        posts[r.place_name].add(r.post_id)
    for r in pj.approx_distinct_words_per_city(spark, folder).collect():
        n = len(words[r.place_name])
        assert r.n_posts == len(posts.pop(r.place_name)) and abs(r.n_words_est - n) <= 0.05 * n + 1
    assert not posts
