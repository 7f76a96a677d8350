"""Streaming jobs end with the same tables as their batch definitions, and a
re-run resumes from the checkpoint without repeating rows."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from trailmix.streaming import jobs as sj
from trailmix.streaming import stream_sql as q
from trailmix.streaming.sinks import stream_dir

from .compare import assert_same, duck

PAIRS = {
    "checkin_stream_ingest": q.CHECKIN_STREAM_INGEST,
    "post_stream_dedup": q.POST_STREAM_DEDUP,
    "streaming_word_count": q.STREAMING_WORD_COUNT,
    "streaming_session_lengths": q.STREAMING_SESSION_LENGTHS,
    "streaming_session_length_histogram": q.STREAMING_SESSION_LENGTH_HISTOGRAM,
    "streaming_sentiment_report": q.STREAMING_SENTIMENT_REPORT,
    "streaming_session_distance": q.STREAMING_SESSION_DISTANCE,
    "streaming_top_sessions": q.STREAMING_TOP_SESSIONS,
    "streaming_hourly_country_checkins": q.STREAMING_HOURLY_COUNTRY_CHECKINS,
    "streaming_daily_city_sentiment": q.STREAMING_DAILY_CITY_SENTIMENT,
}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_stream_matches_batch(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    got = getattr(sj, name)(spark, folder).toPandas()
    assert_same(got, duck(folder).execute(PAIRS[name]).df())


def test_rerun_repeats_nothing(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    first = sj.checkin_stream_ingest(spark, folder).count()
    again = sj.checkin_stream_ingest(spark, folder).count()
    counts = sj.streaming_word_count(spark, folder).toPandas()
    counts_again = sj.streaming_word_count(spark, folder).toPandas()
    assert first == again
    assert_same(counts, counts_again)


def test_table_of_several_files_that_grows(spark, data_dir, tmp_path):
    """Four part files in two deliveries, the earliest rows last, with a stop between."""
    rows = pq.read_table(f"{data_dir}/sf0.001/checkins.parquet").sort_by([("checkin_id", "descending")])
    target = tmp_path / "checkins.parquet"
    target.mkdir()
    for half in (0, 1):
        for k in (2 * half, 2 * half + 1):
            pq.write_table(rows.slice(k * len(rows) // 4, (k + 1) * len(rows) // 4 - k * len(rows) // 4), target / f"part-{k}.parquet")
        got = sj.streaming_session_lengths(spark, str(tmp_path)).toPandas()
    assert_same(got, duck(f"{data_dir}/sf0.001").execute(PAIRS["streaming_session_lengths"]).df())


def part_files(folder, data_dir, table, parts):
    """Adds the given parts of 12 of a table to ``folder``, the earliest rows last."""
    rows = pq.read_table(f"{data_dir}/sf0.001/{table}.parquet")
    rows = rows.take(list(range(len(rows) - 1, -1, -1)))
    target = folder / f"{table}.parquet"
    target.mkdir(parents=True, exist_ok=True)
    for k in parts:
        start = k * len(rows) // 12
        pq.write_table(rows.slice(start, (k + 1) * len(rows) // 12 - start), target / f"part-{k:02d}.parquet")


TABLES = {"streaming_word_count": "text_lines", "post_stream_dedup": "posts", "streaming_sentiment_report": "posts", "streaming_daily_city_sentiment": "posts"}


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_a_delivery_of_many_files_is_one_batch(spark, data_dir, tmp_path, name):
    for fixed in ("cities", "positive_words", "negative_words"):
        (tmp_path / f"{fixed}.parquet").symlink_to(f"{data_dir}/sf0.001/{fixed}.parquet")
    # The second delivery holds repeats of the first one, late rows and new first rows of sessions.
    for parts in (range(7), range(7, 12)):
        part_files(tmp_path, data_dir, TABLES.get(name, "checkins"), parts)
        got = getattr(sj, name)(spark, str(tmp_path)).toPandas()
    assert_same(got, duck(f"{data_dir}/sf0.001").execute(PAIRS[name]).df())
    own = "streaming_session_lengths" if name.endswith("histogram") else "streaming_session_distance" if name == "streaming_top_sessions" else name
    commits = Path(stream_dir(spark, own, str(tmp_path))).glob("checkpoint/*/commits/[0-9]*")
    assert {p.name for p in commits} == {"0", "1"}


def test_country_never_repeats_in_a_row(spark, data_dir):
    from trailmix.plans.checkin_jobs import cross_border_sessions

    for r in cross_border_sessions(spark, f"{data_dir}/sf0.001").collect():
        assert all(a != b for a, b in zip(r.countries, r.countries[1:], strict=False))


def test_field_that_starts_with_a_hash(spark, tmp_path):
    from trailmix.sources.tsv import write_tsv

    write_tsv(spark.createDataFrame([("#city", 1)], "name string, n int"), str(tmp_path / "out"))
    assert [p.read_bytes() for p in (tmp_path / "out").glob("part*")] == [b"name\tn\n#city\t1\n"]
