"""Streaming jobs. Each reads its input table as a stream of files, processes
everything available (``availableNow``) as one batch, however many files that is,
and returns the resulting table.

State lies in tables under the shared work folder: running a job again resumes from
its checkpoint and neither loses nor repeats rows. Nothing is forgotten, so a row
counts however late it arrives, and no executor has to hold the state in memory.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmix.functions import timefmt as tf
from trailmix.functions.text import city_label
from trailmix.operators import checkins as ck
from trailmix.operators import sentiment as se
from trailmix.operators import sessions as ss
from trailmix.operators import words as wo
from trailmix.operators.nearest import nearest_city
from trailmix.sources.schemas import CHECKINS_RAW, POSTS
from trailmix.sources.tables import read_table
from trailmix.streaming.sinks import batch_writer, earlier, latest, merged, not_in, read_batch, read_batches, run_to_end, stream_dir, write_batch


def _epoch_ntz():
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema = {"checkins": CHECKINS_RAW, "posts": POSTS}.get(name) or read_table(spark, folder, name, spread=False).schema
    # As a pattern, the path may be one file or a folder that receives part files.
    return spark.readStream.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parque[t]")


def _start(df: DataFrame, base: str, out: str, sink: Callable[[DataFrame, int], None] | None = None):
    writer = df.writeStream.option("checkpointLocation", f"{base}/checkpoint/{out}")
    return writer.foreachBatch(sink or batch_writer(f"{base}/{out}")).trigger(availableNow=True).start()


# --- ingest -----------------------------------------------------------------


def _append_new(spark: SparkSession, path: str, schema: T.StructType, keys: list[str]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing the rows whose ``keys`` were never written before, once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_batch(not_in(batch.dropDuplicates(keys), earlier(spark, path, schema, batch_id), keys), path, batch_id)

    return write


def checkin_stream_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate, type and append check-ins as they arrive; exact repeats are
    dropped however late they come; rejected rows go to quarantine."""
    base = stream_dir(spark, "checkin_stream_ingest", folder)
    valid = ck.valid_checkins(_stream(spark, folder, "checkins"))
    run_to_end(_start(valid, base, "clean", _append_new(spark, f"{base}/clean", valid.schema, ck.CLEAN_COLUMNS)))
    run_to_end(_start(ck.rejected_checkins(_stream(spark, folder, "checkins")), base, "quarantine"))
    return read_batches(spark, f"{base}/clean", valid.schema).drop("_batch")


def post_stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Append posts as they arrive, dropping repeated deliveries even when late."""
    base = stream_dir(spark, "post_stream_dedup", folder)
    run_to_end(_start(_stream(spark, folder, "posts"), base, "posts", _append_new(spark, f"{base}/posts", POSTS, ["post_id"])))
    return read_batches(spark, f"{base}/posts", POSTS).drop("_batch")


# --- live aggregates --------------------------------------------------------


def _running(
    spark: SparkSession, rows: DataFrame, base: str, out: str, keys: list[str], summary: Callable[[DataFrame], DataFrame], *values: Column
) -> DataFrame:
    """The ``summary`` of all rows so far: each batch adds the summary of its own rows,
    and ``values`` put those of a key together."""
    path = f"{base}/{out}"
    run_to_end(_start(rows, base, out, lambda batch, batch_id: write_batch(summary(batch), path, batch_id)))
    return merged(spark, path, summary(rows).schema, keys, *values)


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running word counts over text lines arriving as a stream."""
    base = stream_dir(spark, "streaming_word_count", folder)
    lines = _stream(spark, folder, "text_lines").select("line")
    return _running(spark, lines, base, "counts", ["word"], wo.word_counts, F.sum("count").alias("count"))


def streaming_session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Every session's current row count and smallest user id."""
    base = stream_dir(spark, "streaming_session_lengths", folder)
    rows = ck.valid_checkins(_stream(spark, folder, "checkins")).select("session_id", "user_id")
    return _running(
        spark, rows, base, "lengths", ["session_id"], ss.session_lengths, F.min("user_id").alias("user_id"), F.sum("n_checkins").alias("n_checkins")
    )


def streaming_session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of the current session lengths (each session under its current length only)."""
    return ss.length_histogram(streaming_session_lengths(spark, folder))


def streaming_sentiment_report(spark: SparkSession, folder: str) -> DataFrame:
    """The city and weekday sentiment table, kept current as posts arrive."""
    base = stream_dir(spark, "streaming_sentiment_report", folder)
    lex = se.lexicon_entries(read_table(spark, folder, "positive_words"), read_table(spark, folder, "negative_words"))
    kept = se.with_polarity(se.with_tokens(se.kept_posts(_stream(spark, folder, "posts"))), lex)
    kept = kept.select("place_name", tf.weekday_of_epoch(tf.local_epoch_ms("epoch_ms", "utc_offset_s")).alias("weekday"), "polarity")
    total = lambda df: df.groupBy("place_name", "weekday").agg(F.sum("polarity").cast("long").alias("sentiment"))
    cur = _running(spark, kept, base, "sentiment", ["place_name", "weekday"], total, F.sum("sentiment").alias("sentiment"))
    return cur.select(
        city_label("place_name").alias("city"), "place_name", "weekday", tf.weekday_name("weekday").alias("weekday_name"), "sentiment"
    ).orderBy("city", "weekday", "place_name")


def streaming_daily_city_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Posts and summed polarity per place and UTC day, each post once, however late."""
    base = stream_dir(spark, "streaming_daily_city_sentiment", folder)
    lex = se.lexicon_entries(read_table(spark, folder, "positive_words"), read_table(spark, folder, "negative_words"))
    scored = se.with_polarity(se.with_tokens(se.kept_posts(_stream(spark, folder, "posts"))), lex)
    day = F.timestamp_add("DAY", tf.epoch_day("epoch_ms"), _epoch_ntz())
    scored = scored.select("post_id", "place_name", day.alias("window_start"), "polarity")
    keys, posts_path, daily_path = ["place_name", "window_start"], f"{base}/posts", f"{base}/daily"
    append = _append_new(spark, posts_path, scored.schema, ["post_id"])

    def totals(posts: DataFrame) -> DataFrame:
        return posts.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_posts"), F.sum("polarity").cast("long").alias("sentiment"))

    def process(batch: DataFrame, batch_id: int) -> None:
        append(batch, batch_id)
        write_batch(totals(read_batch(spark, posts_path, scored.schema, batch_id)), daily_path, batch_id)

    run_to_end(_start(scored, base, "daily", process))
    return merged(spark, daily_path, totals(scored).schema, keys, F.sum("n_posts").alias("n_posts"), F.sum("sentiment").alias("sentiment"))


_HOURLY_SCHEMA = "country_code string, window_start timestamp_ntz, n_checkins bigint, n_users bigint"


def streaming_hourly_country_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct check-ins and users per country of the nearest city and UTC hour,
    written anew for the windows that a batch changes, with its rows kept for late ones."""
    base = stream_dir(spark, "streaming_hourly_country_checkins", folder)
    rows_path, located_path, counts_path = f"{base}/rows", f"{base}/located", f"{base}/counts"
    cities, keys = read_table(spark, folder, "cities"), ["country_code", "window_start"]
    hour = F.timestamp_add("HOUR", F.floor(tf.ntz_epoch_seconds("utc_time") / 3600).cast("long"), _epoch_ntz())
    rows = ck.valid_checkins(_stream(spark, folder, "checkins")).select("checkin_id", "user_id", hour.alias("window_start"), "lat", "lon")
    located_schema = T.StructType([T.StructField("country_code", T.StringType()), *[rows.schema[c] for c in ("window_start", "checkin_id", "user_id")]])

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, rows_path, batch_id)
        located = nearest_city(read_batch(spark, rows_path, rows.schema, batch_id), cities).filter(F.col("country_code").isNotNull())
        write_batch(located.select(*located_schema.fieldNames()).distinct(), located_path, batch_id)
        known = _with_earlier(spark, located_path, located_schema, batch_id, keys)
        counts = known.groupBy(*keys).agg(F.count_distinct("checkin_id").alias("n_checkins"), F.count_distinct("user_id").alias("n_users"))
        write_batch(counts, counts_path, batch_id)

    run_to_end(_start(rows, base, "counts", process))
    return latest(spark, counts_path, T.StructType.fromDDL(_HOURLY_SCHEMA), keys)


def _with_earlier(spark: SparkSession, path: str, schema: T.StructType, batch_id: int, keys: list[str]) -> DataFrame:
    """The rows of one batch and all earlier rows of the keys that it touches."""
    new, old = read_batch(spark, path, schema, batch_id), earlier(spark, path, schema, batch_id)
    return new if old is None else new.union(old.join(new.select(*keys).distinct(), keys, "left_semi").select(*new.columns))


# --- session distance with late anchors ------------------------------------

_SESSION_SCHEMA = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("n_checkins", T.LongType()),
        T.StructField("distance_km", T.DoubleType()),
    ]
)


def _session_distance_state(spark: SparkSession, folder: str) -> DataFrame:
    """Every session's anchor distance, kept current as rows arrive.

    A late row earlier than a session's anchor becomes the new anchor, so the
    distance cannot be updated from a running sum. Each micro-batch appends its
    valid rows to the stream's row table and recomputes only the sessions it
    touched, from all of their rows.
    """
    base = stream_dir(spark, "streaming_session_distance", folder)
    rows_path, out_path = f"{base}/rows", f"{base}/sessions"
    valid = ck.valid_checkins(_stream(spark, folder, "checkins")).select("session_id", "user_id", "checkin_id", "utc_time", "lat", "lon")

    def process(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, rows_path, batch_id)
        rows = _with_earlier(spark, rows_path, valid.schema, batch_id, ["session_id"])
        stats = ss.session_stats(rows).select("session_id", "user_id", "n_checkins", F.col("anchor_km").alias("distance_km"))
        write_batch(stats, out_path, batch_id)

    run_to_end(_start(valid, base, "sessions", process))
    return latest(spark, out_path, _SESSION_SCHEMA, ["session_id"])


def streaming_session_distance(spark: SparkSession, folder: str) -> DataFrame:
    """``session_id, n_checkins, distance_km`` of every session, kept current as
    rows, including late ones, stream in."""
    return _session_distance_state(spark, folder).select("session_id", "n_checkins", "distance_km")


def streaming_top_sessions(spark: SparkSession, folder: str, k: int = 100, min_km: float = 50.0) -> DataFrame:
    """The current top sessions by anchor distance (at least ``min_km``)."""
    cur = _session_distance_state(spark, folder).withColumnRenamed("distance_km", "anchor_km")
    return ss.top_k(cur, "anchor_km", k, min_km, extra=("user_id",))
