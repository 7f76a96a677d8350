"""Properties: the grid nearest-city join equals brute force everywhere on the
sphere, histogram totals add up, and partitioning does not change results."""

import numpy as np
from pyspark.sql import functions as F

from trailmix.operators import checkins as ck
from trailmix.operators import sessions as ss
from trailmix.operators.cities import valid_cities
from trailmix.operators.nearest import city_lists, nearest_city, nearest_city_brute_force

from . import builders as b


def _random_points(rng, n):
    lat = np.degrees(np.arcsin(rng.uniform(-1, 1, n)))
    lon = rng.uniform(-180, 180, n)
    # Awkward places: poles, the date line, the origin and exact city positions.
    extra = [(90.0, 0.0), (-90.0, 45.0), (0.0, 180.0), (0.0, -180.0), (0.0, 0.0), (89.9999, -179.9999)]
    return [(float(a), float(o)) for a, o in zip(lat, lon)] + extra


def test_grid_join_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    city_pts = _random_points(rng, 300)
    # Clustered cities plus a duplicated position to exercise ties.
    city_pts += [(45.0 + rng.normal(0, 0.01), 7.0 + rng.normal(0, 0.01)) for _ in range(50)] + [city_pts[0]]
    cities = b.cities(spark, [(i + 1, f"c{i}", la, lo, f"K{i % 17}") for i, (la, lo) in enumerate(city_pts)])
    pts = _random_points(rng, 2000) + city_pts[:20] + [(45.0, 7.0)] * 5
    points = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(pts)], "_pid long, lat double, lon double")
    for factors in [(0.05, 0.5), (0.5,), (2.0, 8.0)]:
        grid = nearest_city(points, cities, coarse_factors=factors).select("_pid", "city_id", "dist_km").toPandas().set_index("_pid")
        brute = nearest_city_brute_force(points, cities).select("_pid", "city_id", "dist_km").toPandas().set_index("_pid")
        assert len(grid) == len(pts)
        joined = grid.join(brute, rsuffix="_b")
        assert (joined.city_id == joined.city_id_b).all()
        assert np.allclose(joined.dist_km, joined.dist_km_b, atol=1e-9)


def test_positions_far_from_every_city_meet_few_cities(spark):
    rng = np.random.default_rng(5)
    # All cities lie in one small area, so nearly every position on the sphere is far away.
    places = zip(rng.uniform(40, 45, 2000).tolist(), rng.uniform(5, 10, 2000).tolist())
    cities = b.cities(spark, [(i + 1, f"c{i}", la, lo, "K") for i, (la, lo) in enumerate(places)])
    sizes = city_lists(valid_cities(cities), 3, 12).select(F.size("_cands").alias("n")).agg(F.max("n"), F.avg("n")).first()
    assert sizes[0] <= 200 and sizes[1] <= 20


def test_shuffle_path_equals_broadcast_path(spark):
    rng = np.random.default_rng(3)
    cities = b.cities(spark, [(i + 1, f"c{i}", la, lo, "K") for i, (la, lo) in enumerate(_random_points(rng, 200))])
    points = spark.createDataFrame([(i, la, lo) for i, (la, lo) in enumerate(_random_points(rng, 500))], "_pid long, lat double, lon double")
    a = nearest_city(points, cities).select("_pid", "city_id").orderBy("_pid").collect()
    c = nearest_city(points, cities, broadcast_limit=0).select("_pid", "city_id").orderBy("_pid").collect()
    assert a == c


def test_points_of_a_large_gazetteer_meet_the_cities_in_one_join(spark):
    cities = spark.createDataFrame(
        [(1, "A", 0.0, 0.0, "AA", "Aland", "Other"), (1, "A", 0.0, 0.0, "AA", "Aland", "Other"), (2, "B", 50.0, 50.0, "BB", None, "Other")],
        "city_id long, name string, lat double, lon double, country_code string, country_name string, type string",
    )
    points = spark.createDataFrame([(1, 1.0, 1.0), (2, 49.0, 51.0), (3, None, 2.0)], "_pid long, lat double, lon double")
    small, large = nearest_city(points, cities), nearest_city(points, cities, broadcast_limit=0)
    assert sorted(map(str, small.collect())) == sorted(map(str, large.collect()))
    joins = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("Join LeftOuter")
    assert (joins(small), joins(large)) == (3, 2)


def test_histogram_adds_up_and_repartition_changes_nothing(spark, data_dir):
    from trailmix.sources.tables import read_table

    raw = read_table(spark, f"{data_dir}/odd", "checkins")
    valid = ck.valid_checkins(raw)
    hist = ss.length_histogram(ss.session_lengths(valid))
    total = hist.agg(F.sum(F.col("n_checkins") * F.col("n_sessions"))).first()[0]
    assert total == valid.count()
    a = ss.session_stats(valid, path=True).select("session_id", F.round("anchor_km", 6), "n_checkins").orderBy("session_id").collect()
    c = ss.session_stats(valid.repartition(13), path=True, chunk_seconds=600).select("session_id", F.round("anchor_km", 6), "n_checkins").orderBy("session_id").collect()
    assert a == c


def test_path_equals_anchor_for_two_points(spark, data_dir):
    from trailmix.sources.tables import read_table

    valid = ck.valid_checkins(read_table(spark, f"{data_dir}/sf0.001", "checkins"))
    st = ss.session_stats(valid, path=True).filter("n_checkins <= 2")
    bad = st.filter(F.abs(F.col("anchor_km") - F.col("path_km")) > 1e-6).count()
    assert st.count() > 0 and bad == 0


def test_small_pieces_give_the_same_steps(spark, data_dir):
    from trailmix.sources.tables import read_table

    valid = ck.clean_checkins(read_table(spark, f"{data_dir}/sf0.001", "checkins"))
    a = ss.session_stats(valid, path=True, chunk_seconds=3600).select("session_id", F.round("path_km", 6)).orderBy("session_id").collect()
    c = ss.session_stats(valid, path=True, chunk_seconds=60).select("session_id", F.round("path_km", 6)).orderBy("session_id").collect()
    assert a == c
