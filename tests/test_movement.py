"""Movement and trend jobs against reference SQL and worked cases. All rows are invented."""

import pytest

from trailmix.operators.checkins import valid_checkins
from trailmix.operators.tiles import tile_column, tile_number, tile_row
from trailmix.plans import post_trend_jobs as tj

from . import builders as b


def written(tmp_path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_tiles_at_the_edges_of_the_map(spark):
    points = spark.createDataFrame([(90.0, 180.0), (-90.0, -180.0), (0.0, 0.0), (0.0001, -0.0001)], "lat double, lon double")
    got = points.select(tile_number("lat", "lon", 12).alias("tile")).select(tile_column(), tile_row()).collect()
    assert list(map(tuple, got)) == [(4095, 0), (0, 4095), (2048, 2048), (2047, 2047)]


def test_hashtags_of_any_script_over_days_without_posts(spark, tmp_path):
    day = 86_400_000
    texts = [(1, 0, "#Sun #sun ##été_1 #"), (2, 0, "#sun!"), (2, 0, "#sun!"), (3, 7, "#sun#日本"), (4, 8, "#SUN"), (5, 8, None)]
    posts = b.posts(spark, [{"post_id": i, "epoch_ms": d * day + 5, "country": "X", "text": t} for i, d, t in texts])
    got = tj.trending_hashtags(spark, written(tmp_path, posts=posts)).orderBy("day", "tag_rank").collect()
    assert [(r.day.day, r.tag_rank, r.tag, r.n_posts, r.n_before, r.surge) for r in got] == [
        (1, 1, "sun", 2, 0, 14), (1, 2, "été_1", 1, 0, 7), (8, 1, "日本", 1, 0, 7), (8, 2, "sun", 1, 2, 5), (9, 1, "sun", 1, 1, 6),
    ]


def test_exchanging_the_lists_turns_the_scores(spark, tmp_path):
    texts = ["good sea", "good sea sun", "bad rain", "bad sea", "plain", "good bad tie"]
    posts = b.posts(spark, [{"post_id": i, "epoch_ms": 0, "lang": "en", "text": t} for i, t in enumerate(texts)])
    good, bad = b.words(spark, ["good"]), b.words(spark, ["bad"])
    one = {r.word: tuple(r)[1:] for r in tj.lexicon_candidates(spark, written(tmp_path / "1", posts=posts, positive_words=good, negative_words=bad)).collect()}
    two = {r.word: tuple(r)[1:] for r in tj.lexicon_candidates(spark, written(tmp_path / "2", posts=posts, positive_words=bad, negative_words=good)).collect()}
    assert {w: x[:2] for w, x in one.items()} == {"sea": (2, 1), "sun": (1, 0), "rain": (0, 1)}
    assert {w: (n, p, pytest.approx(-o), pytest.approx(-z)) for w, (p, n, o, z) in one.items()} == two
