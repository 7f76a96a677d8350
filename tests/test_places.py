"""Place jobs and the search index against reference SQL, least squares and worked cases. All rows are invented."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from trailmix.operators.medians import exact_medians
from trailmix.operators.nearby import places_within
from trailmix.plans import checkin_jobs as cj
from trailmix.plans import place_jobs as pl
from trailmix.plans import place_sql as ps
from trailmix.plans import text_jobs as tj

from . import builders as b
from .compare import assert_same, duck

PAIRS = {
    "anonymous_checkin_release": (pl.anonymous_checkin_release, ps.ANONYMOUS_CHECKIN_RELEASE),
    "sentiment_hot_spots": (pl.sentiment_hot_spots, ps.SENTIMENT_HOT_SPOTS),
    "text_search_index": (tj.text_search_index, tj.TEXT_SEARCH_INDEX_SQL),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    job, sql = PAIRS[name]
    folder = f"{data_dir}/{scale}"
    assert_same(job(spark, folder).toPandas(), duck(folder).execute(sql).df())


def test_released_and_withheld_rows_are_all_rows(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    got = pl.anonymous_checkin_release(spark, folder).agg(F.sum("n_checkins"), F.min("n_users")).first()
    assert got[0] + spark.table("withheld_checkins").first()[0] == cj.clean_rows(spark, folder).count()
    assert got[1] >= 10


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_gravity_model_is_the_least_squares_fit(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    got = pl.city_gravity_model(spark, folder).toPandas()
    sizes = cj.city_checkin_counts(spark, folder).toPandas().set_index("city_id").n_checkins
    moves = cj.city_transitions(spark, folder).toPandas()
    assert sorted(zip(got.from_city_id, got.to_city_id, got.n_moves)) == sorted(zip(moves.from_city_id, moves.to_city_id, moves.n_moves))
    x = np.column_stack([np.ones(len(got)), *np.log([sizes[got.from_city_id], sizes[got.to_city_id], got.km])])
    fit = np.linalg.lstsq(x, np.log(got.n_moves), rcond=None)[0]
    assert np.allclose(np.exp(x @ fit), got.expected_moves)
    assert abs(np.log(got.ratio).sum()) < 1e-6
    assert spark.table("gravity_coefficients").count() == 1


def test_forecasts_beat_repeating_the_last_week(spark, data_dir):
    got = pl.country_activity_forecast(spark, f"{data_dir}/sf0.01").toPandas()
    assert (got.groupby("country_code").size() == 28).all() and (got.n_forecast >= 0).all()
    assert (got.n_users - got.n_forecast).abs().sum() <= (got.n_users - got.n_naive).abs().sum()
    ahead = spark.table("activity_forecast").toPandas()
    assert ahead.local_date.min() > got.local_date.max() and ahead.local_date.nunique() == 28


def test_forecasts_see_only_earlier_days(spark, tmp_path):
    cities = b.cities(spark, [(1, "One", 0.0, 0.0, "AA")])
    days = [f"2012-{m:02d}-{d:02d} 10:00:00" for m in (4, 5, 6) for d in range(1, 31)]
    rows = [(k, k % 3, "s", day, 0, 0.0, 0.0) for k, day in enumerate(days)]
    more = rows + [(1000 + u, u, "s", days[-5], 0, 0.0, 0.0) for u in range(20)]
    got = []
    for name, table in (("few", rows), ("many", more)):
        b.checkins(spark, table).write.parquet(f"{tmp_path}/{name}/checkins.parquet")
        cities.write.parquet(f"{tmp_path}/{name}/cities.parquet")
        got.append(pl.country_activity_forecast(spark, f"{tmp_path}/{name}").orderBy("local_date").toPandas())
    assert got[0].n_forecast.tolist() == got[1].n_forecast.tolist()
    # The last week before the forecast lacks a row on 31 May.
    assert got[0].n_naive.tolist() == [int(k % 7 != 4) for k in range(28)] and got[1].n_users.max() > 10


def test_medians_of_even_odd_and_repeated_values(spark):
    groups = {"a": [3.0], "b": [1.0, 2.0], "c": [-5.0, 0.0005, 0.0006, 9.0, 9.0], "d": [7.0] * 6 + [1.0] * 5, "e": [1.0, 1.0, 4.0, 4.0]}
    rows = spark.createDataFrame([(g, v) for g, vs in groups.items() for v in [*vs, None]], "g string, v double")
    for cell in (0.001, 100.0):
        assert {r.g: r.v for r in exact_medians(rows, "g", "v", cell).collect()} == {g: pytest.approx(np.median(v)) for g, v in groups.items()}


def test_places_meet_over_the_date_line_and_the_pole(spark):
    rows = [("a", 1, 10.0, 179.9), ("b", 2, 10.0, -179.9), ("c", 3, 89.9, 0.0), ("d", 4, 89.9, 180.0), ("e", 5, 0.0, 0.0), ("f", 6, 0.0, 1.8)]
    got = places_within(spark.createDataFrame(rows, "k string, v int, lat double, lon double"), "k", "v", 200.0).collect()
    assert sorted(map(tuple, got)) == [("a", 1), ("a", 2), ("b", 1), ("b", 2), ("c", 3), ("c", 4), ("d", 3), ("d", 4), ("e", 5), ("f", 6)]
