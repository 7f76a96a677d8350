"""Hand-worked cases for thresholds, ties and the documented semantic choices."""

import math

import pytest
from pyspark.sql import functions as F

from trailmix.functions.geo import haversine_km
from trailmix.functions.timefmt import add_minutes, parse_checkin_time, weekday_of_epoch
from trailmix.operators import checkins as ck
from trailmix.operators import sentiment as se
from trailmix.operators import sessions as ss
from trailmix.operators import words as wo
from trailmix.operators.nearest import nearest_city

from . import builders as b


def _stats(spark, sessions, path=True, **kw):
    rows = []
    for i, (sid, pts) in enumerate(sessions.items()):
        rows += b.session_points(spark, sid, pts, start_minute=0)
    valid = ck.valid_checkins(b.checkins(spark, rows))
    st = ss.session_stats(valid, path=path, **kw).toPandas().set_index("session_id")
    return st


@pytest.mark.parametrize(
    "points,anchor,path,swapped",
    [
        ([(1, 1)], 0.0, 0.0, 0.0),
        ([(0, 0), (0, 1), (0, 2), (0, 3)], 667.169560, 333.584780, 667.169560),
        ([(0, 0), (0, 0.2), (0, 0.21), (0, 0.22)], 70.052804, 24.462884, 70.052804),
        ([(60, 0), (60, 1)], 55.596934, 55.596934, 111.194927),
        ([(0, 179.5), (0, -179.5)], 111.194927, 111.194927, 111.194927),
    ],
)
def test_session_distance_metrics(spark, points, anchor, path, swapped):
    st = _stats(spark, {"s": points})
    assert st.loc["s", "anchor_km"] == pytest.approx(anchor, abs=1e-6)
    assert st.loc["s", "path_km"] == pytest.approx(path, abs=1e-6)
    sw = _stats(spark, {"s": points}, path=False, lat="lon", lon="lat")
    assert sw.loc["s", "anchor_km"] == pytest.approx(swapped, abs=1e-6)


def test_distance_of_missing_point_is_null(spark):
    df = spark.createDataFrame([(0.0, 0.0, None, None)], "a double, b double, c double, d double")
    assert df.select(haversine_km("a", "b", "c", "d")).first()[0] is None


def test_local_time_crosses_the_year(spark):
    df = spark.createDataFrame([("2012-12-31 22:30:00", 240)], "s string, o int")
    got = df.select(add_minutes(parse_checkin_time("s"), "o").cast("string")).first()[0]
    assert got == "2013-01-01 02:30:00"


@pytest.mark.parametrize(
    "text,ok",
    [
        ("2012-7-3 9:5:0", True),
        ("2013-02-30 10:15:00", False),
        ("2012-07-03T09:05:00Z", False),
        ("n/a", False),
        ("2012-13-01 00:00:00", False),
        ("", False),
        ("2012-07-03 24:00:00", False),
        ("2012-07-03 09:05:60", False),
        ("2012-07-03  09:05:00", False),
        ("2012-02-29 23:59:59", True),
        ("2013-02-29 23:59:59", False),
    ],
)
def test_strict_time_parsing(spark, text, ok):
    df = spark.createDataFrame([(text,)], "s string")
    assert (df.select(parse_checkin_time("s")).first()[0] is not None) == ok


@pytest.mark.parametrize(
    "epoch,offset,ms,s",
    [(0, 0, 3, 3), (0, -1, 2, 2), (86400, 0, 3, 4), (1446502476064, -18000, 0, 1)],
)
def test_weekday_units(spark, epoch, offset, ms, s):
    df = spark.createDataFrame([(epoch, offset)], "e long, o long")
    got_ms = df.select(weekday_of_epoch(F.col("e") + F.col("o") * 1000)).first()[0]
    got_s = df.select(weekday_of_epoch(F.col("e") + F.col("o"), unit="s")).first()[0]
    assert (got_ms, got_s) == (ms, s)


POLARITY_CASES = [
    ("Good, good and bad.", 1, 1),
    ("great great great!", 1, 1),
    ("so bad", -1, 0),
    ("fine!", 0, 0),
    ("not good.", 1, 1),
    ("great-ish bad2bad!", -1, -1),
    ("so-so.", 0, 0),
    ("goodé", 1, 1),
    (None, 0, 0),
]


@pytest.mark.parametrize("more", [0, 30_000])
def test_polarity(spark, more):
    """Long lists score like short ones, and a post delivered twice like one delivered once."""
    letters = spark.range(more).select((F.col("id") + 1).alias("line_no"), F.translate(F.concat(F.lit("0"), F.col("id").cast("string")), "0123456789", "qrstuvwxyz").alias("word"))
    good = b.words(spark, ["good", "great", "fine"]).union(letters)
    lex = se.lexicon_entries(good, b.words(spark, ["bad", "fine", "so-so"]))
    posts = spark.createDataFrame([(i, t) for i, (t, _, _) in enumerate(POLARITY_CASES)], "post_id long, text string")
    for drop_last, col in [(False, 1), (True, 2)]:
        rows = se.with_polarity(se.with_tokens(posts.union(posts), drop_last=drop_last), lex).select("post_id", "polarity").collect()
        got = dict(rows)
        assert len(rows) == 2 * len(got) == 2 * len(set(rows))
        assert [got[i] for i in range(len(POLARITY_CASES))] == [c[col] for c in POLARITY_CASES]


def test_lexicon_skips_comments_and_blank_lines(spark):
    lex = se.lexicon_entries(b.words(spark, [";; header", "", "good", "good", "Nice "]), b.words(spark, ["bad", "good"]))
    got = {r.word: (r.is_pos, r.is_neg) for r in lex.collect()}
    assert got == {"good": (True, True), "Nice ": (True, False), "bad": (False, True)}


def test_word_count_keeps_empty_words(spark):
    lines = spark.createDataFrame([(1, "a  b A a"), (2, "")], "line_id long, line string")
    got = dict(wo.word_counts(lines).collect())
    assert got == {"a": 2, "b": 1, "A": 1, "": 2}


def test_nearest_city_cases(spark):
    pts = spark.createDataFrame([(1, 0.0, 100.0), (2, 10.0, 179.9)], "pid long, lat double, lon double")
    cities = b.cities(spark, [(1, "A", 0.0, 0.0, "AA"), (2, "B", 1.0, 100.0, "BB"), (3, "C", 10.0, 178.0, "CC"), (4, "D", 10.0, -179.9, "DD")])
    got = dict(nearest_city(pts, cities).select("pid", "city_name").collect())
    assert got == {1: "B", 2: "D"}


def test_nearest_city_tie_goes_to_lowest_id(spark):
    pts = spark.createDataFrame([(1, 5.0, 5.0), (2, 0.0, 0.0)], "pid long, lat double, lon double")
    cities = b.cities(spark, [(9, "X", 5.0, 5.0, "X"), (7, "Y", 5.0, 5.0, "Y"), (8, "L", 0.0, 1.0, "L"), (6, "R", 0.0, -1.0, "R")])
    got = dict(nearest_city(pts, cities).select("pid", "city_id").collect())
    assert got == {1: 7, 2: 6}


def test_header_lines_are_dropped(spark, tmp_path):
    from trailmix.sources.tsv import read_checkins_tsv

    header = "\t".join(["checkin_id", "user_id", "session_id", "utc_time", "tz_offset_min", "lat", "lon", "category", "subcategory"])
    body = "1\t2\t2_XX_1\t2012-5-1 10:0:0\t60\t1.5\t2.5\tFood\tCafe"
    (tmp_path / "a.tsv").write_text(f"{header}\n{body}\n{header}\n{body}\n")
    df = read_checkins_tsv(spark, str(tmp_path / "a.tsv"))
    assert df.count() == 2 and df.filter("checkin_id = 1").count() == 2


def test_unclosed_quote_keeps_fields(spark, tmp_path):
    from trailmix.sources.tsv import read_posts_tsv

    # An invented post whose text opens a quote and never closes it.
    fields = ["1446502476064", "United States", "US", "city", "Lakeside, AA", "en", "Name", "handle", "-18000", "12", '"so good', "40.1", "-75.2", "7"]
    line = "\t".join(fields[:13])
    (tmp_path / "p.tsv").write_text(f"{line}\n")
    row = read_posts_tsv(spark, str(tmp_path / "p.tsv")).first()
    assert row.text == '"so good' and row.lat == pytest.approx(40.1)


def test_tsv_writer_rejects_tabs(spark, tmp_path):
    from trailmix.sources.tsv import UnsafeFieldError, write_tsv

    df = spark.createDataFrame([("a\tb",)], "x string")
    with pytest.raises(UnsafeFieldError):
        write_tsv(df, str(tmp_path / "out"))


def test_tsv_parts_follow_each_other_under_one_header(spark, tmp_path):
    from trailmix.sources.tsv import write_tsv

    df = spark.range(5000).select((F.col("id") % 7).alias("k"), (5000 - F.col("id")).alias("n"), F.when(F.col("id") > 9, F.lit("#x")).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_tsv(df, str(tmp_path / "out"), columns=["text", "n"], header=["a", "b"], order=["k", "n"])
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    parts = sorted((tmp_path / "out").glob("part-*"))
    lines = "".join(p.read_text() for p in parts).splitlines()
    want = sorted((k % 7, 5000 - k, "#x" if k > 9 else "") for k in range(5000))
    assert len(parts) > 1 and lines == ["a\tb", *[f"{t}\t{n}" for _, n, t in want]]


def test_min_distance_threshold_and_top_k_ties(spark):
    st = spark.createDataFrame(
        [("a", 4, 49.999), ("b", 4, 50.0)] + [(f"t{i:03d}", 1, 60.0) for i in range(101)],
        "session_id string, n_checkins long, anchor_km double",
    )
    top = ss.top_k(st, "anchor_km", k=100, min_km=50.0).toPandas()
    assert len(top) == 100 and "a" not in set(top.session_id) and "b" not in set(top.session_id)
    assert list(top.session_id) == [f"t{i:03d}" for i in range(100)]
    assert list(top.session_rank) == list(range(1, 101))
    few = ss.top_k(st.filter("session_id in ('a', 'b')"), "anchor_km").toPandas()
    assert list(few.session_id) == ["b"]


def test_namesakes_stay_separate(spark):
    from trailmix.functions.text import city_label, state_label

    df = spark.createDataFrame([("Lakeside, AA",), ("Lakeside, BB",), ("Plainville",)], "p string")
    got = df.select(city_label("p"), state_label("p")).collect()
    assert [tuple(r) for r in got] == [("Lakeside", "AA"), ("Lakeside", "BB"), ("Plainville", None)]
