"""Post jobs: ingest, tokens, word-list polarity, local calendar and the
sentiment reports per US city place.

Every job takes ``(spark, folder)`` and returns a DataFrame. "Kept" posts are
English posts tagged with a US city, with a known author offset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmix.functions import timefmt as tf
from trailmix.functions.geo import valid_position
from trailmix.functions.text import city_label, state_label
from trailmix.operators import sentiment as se
from trailmix.operators.nearest import nearest_city
from trailmix.session import work_path, write_table
from trailmix.sources.schemas import POST_COLUMNS
from trailmix.sources.tables import read_table
from trailmix.sources.tsv import write_tsv

# Header line of the written sentiment report.
SENTIMENT_REPORT_HEADER = ["city", "weekday", "overall sentiment"]


def posts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "posts")


def distinct_posts(spark: SparkSession, folder: str, cols: list[str] | None = None) -> DataFrame:
    """One row per post_id, keeping ``cols`` (all columns by default).

    Repeated deliveries of a post are identical copies, so a plain distinct
    over the needed columns collapses them; it runs as a hash aggregate with
    map-side combining, where keeping "any copy" per id would sort every post.
    """
    p = posts(spark, folder)
    return (p.select(*cols) if cols else p).distinct()


def lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return se.lexicon_entries(read_table(spark, folder, "positive_words"), read_table(spark, folder, "negative_words"))


def _weekday_cols(df: DataFrame) -> DataFrame:
    local = tf.local_epoch_ms("epoch_ms", "utc_offset_s")
    return df.withColumn("weekday", tf.weekday_of_epoch(local))


def scored_kept_posts(spark: SparkSession, folder: str, once: bool = False) -> DataFrame:
    """Kept posts with tokens, polarity and local weekday. ``once`` counts every
    post_id once instead of every delivery."""
    p = posts(spark, folder)
    if once:
        p = p.select("post_id", "epoch_ms", "utc_offset_s", "country", "place_type", "place_name", "lang", "text").distinct()
    kept = se.with_tokens(se.kept_posts(p))
    return _weekday_cols(se.with_polarity(kept, lexicon(spark, folder)))


def post_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Collapse repeated deliveries to one row per post and write the post table,
    a new one each time (so a re-run adds no post twice)."""
    out = distinct_posts(spark, folder).select(*POST_COLUMNS)
    table = write_table(out, "posts_clean")
    table.createOrReplaceTempView("posts_clean")
    return table


def lexicon_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Both word lists as one table of distinct entries with list memberships, written out."""
    table = write_table(lexicon(spark, folder), "lexicon")
    table.createOrReplaceTempView("lexicon")
    return table


def lexicon_entry_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per list and distinct entry: lines holding it, whether any token can equal
    it, and whether the other list has it too."""
    keep = (F.col("word") != F.lit("")) & ~F.col("word").startswith(";")
    pos = read_table(spark, folder, "positive_words").filter(keep).select(F.lit("positive").alias("list"), "word")
    neg = read_table(spark, folder, "negative_words").filter(keep).select(F.lit("negative").alias("list"), "word")
    per = pos.unionByName(neg).groupBy("list", "word").agg(F.count(F.lit(1)).alias("n_lines"))
    lists = per.groupBy("word").agg(F.count(F.lit(1)).alias("_n_lists"))
    return per.join(lists, on="word").select(
        "list", "word", "n_lines", se.matchable().alias("matchable"), (F.col("_n_lists") > 1).alias("on_both")
    )


def us_city_english_posts(spark: SparkSession, folder: str) -> DataFrame:
    """English posts tagged with a US city, with the fields the sentiment work uses."""
    kept = se.kept_posts(posts(spark, folder), require_offset=False)
    return kept.select("post_id", "epoch_ms", "utc_offset_s", "country", "place_type", "place_name", "lang", "text")


def post_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every post's text as lower-case a-z words."""
    return se.with_tokens(distinct_posts(spark, folder, ["post_id", "text"])).select("post_id", "tokens", "n_tokens")


def post_polarity(spark: SparkSession, folder: str) -> DataFrame:
    """Positive and negative word hits of every post and the sign of their difference."""
    scored = se.with_polarity(se.with_tokens(distinct_posts(spark, folder, ["post_id", "text"])), lexicon(spark, folder))
    return scored.select("post_id", "n_pos", "n_neg", "polarity")


def post_local_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Local weekday, weekday name, date and hour of every post."""
    p = distinct_posts(spark, folder, ["post_id", "epoch_ms", "utc_offset_s"])
    local = tf.local_epoch_ms("epoch_ms", "utc_offset_s")
    wd = tf.weekday_of_epoch(local)
    return p.select(
        "post_id",
        wd.alias("weekday"),
        tf.weekday_name(wd).alias("weekday_name"),
        tf.local_date_of_ms(local).alias("local_date"),
        tf.local_hour_of_ms(local).alias("local_hour"),
    )


def _sentiment_by_place_weekday(spark: SparkSession, folder: str) -> DataFrame:
    s = scored_kept_posts(spark, folder)
    return s.groupBy("place_name", "weekday").agg(
        F.sum("polarity").cast("long").alias("sentiment"),
        F.count(F.lit(1)).alias("n_posts"),
        F.sum((F.col("polarity") == 1).cast("long")).alias("n_positive"),
        F.sum((F.col("polarity") == -1).cast("long")).alias("n_negative"),
        F.sum((F.col("polarity") == 0).cast("long")).alias("n_neutral"),
    )


def sentiment_report(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Summed polarity per place and local weekday, ordered by city, weekday and
    place, written as a TSV report with day names; returns the ordered rows."""
    agg = _sentiment_by_place_weekday(spark, folder)
    out = agg.select(
        city_label("place_name").alias("city"),
        "place_name",
        "weekday",
        tf.weekday_name("weekday").alias("weekday_name"),
        "sentiment",
    )
    order = ["city", "weekday", "place_name"]
    path = out_path or work_path(spark, "exports", "sentiment_report")
    write_tsv(out, path, columns=["city", "weekday_name", "sentiment"], header=SENTIMENT_REPORT_HEADER, order=order)
    return out.orderBy(*order)


def city_weekday_sentiment_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per place and weekday: summed polarity and the post counts behind it."""
    agg = _sentiment_by_place_weekday(spark, folder)
    return agg.select(
        city_label("place_name").alias("city"), "place_name", "weekday", "sentiment", "n_posts", "n_positive", "n_negative", "n_neutral"
    )


def city_sentiment_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Overall sentiment per place over all days, densely ranked by net score."""
    s = scored_kept_posts(spark, folder, once=True)
    per = s.groupBy("place_name").agg(F.count(F.lit(1)).alias("n_posts"), F.sum("polarity").cast("long").alias("sentiment"))
    # Rank the distinct scores (far fewer than places) and join the ranks back.
    scores = per.select("sentiment").distinct()
    ranks = scores.select("sentiment", F.dense_rank().over(Window.orderBy(F.col("sentiment").desc())).cast("int").alias("rank_by_sentiment"))
    return per.join(ranks, on="sentiment").select(
        city_label("place_name").alias("city"),
        "place_name",
        "n_posts",
        "sentiment",
        (F.col("sentiment") / F.col("n_posts")).alias("mean_polarity"),
        "rank_by_sentiment",
    )


def state_weekday_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Summed polarity per state (text after the last comma) and local weekday."""
    s = scored_kept_posts(spark, folder)
    return s.groupBy(state_label("place_name").alias("state"), "weekday").agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("polarity").cast("long").alias("sentiment")
    )


def city_daily_sentiment_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Daily summed polarity per place with a trailing seven-day total."""
    s = scored_kept_posts(spark, folder, once=True)
    local = tf.local_epoch_ms("epoch_ms", "utc_offset_s")
    daily = s.groupBy("place_name", tf.local_date_of_ms(local).alias("local_date")).agg(
        F.count(F.lit(1)).alias("n_posts"), F.sum("polarity").cast("long").alias("sentiment")
    )
    w = Window.partitionBy("place_name").orderBy(F.unix_date("local_date")).rangeBetween(-6, 0)
    return daily.withColumn("sentiment_7d", F.sum("sentiment").over(w).cast("long"))


def _kept_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """(post_id, place_name, word) for every token of every kept post, once per post."""
    kept = se.kept_posts(posts(spark, folder)).select("post_id", "place_name", "text").distinct()
    return se.with_tokens(kept).select("post_id", "place_name", F.explode("tokens").alias("word"))


def post_word_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences and document frequency of every token of the kept posts."""
    per_post = _kept_tokens(spark, folder).groupBy("word", "post_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_post.groupBy("word").agg(F.sum("_n").alias("n_occurrences"), F.count(F.lit(1)).alias("n_posts"))


def lexicon_word_hits(spark: SparkSession, folder: str) -> DataFrame:
    """How often each word-list entry occurs in the kept posts."""
    freq = post_word_frequencies(spark, folder)
    lex = lexicon(spark, folder)
    return freq.join(lex, on="word").select("word", "is_pos", "is_neg", F.col("n_occurrences").alias("n_hits"), "n_posts")


def top_words_per_city(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent words of each place's kept posts."""
    counts = _kept_tokens(spark, folder).groupBy("place_name", "word").agg(F.count(F.lit(1)).alias("n_occurrences"))
    w = Window.partitionBy("place_name").orderBy(F.col("n_occurrences").desc(), F.col("word").asc())
    # The row-number filter is applied per task before the shuffle as well, so a
    # place holding a large share of posts does not become a hot spot.
    return counts.withColumn("word_rank", F.row_number().over(w).cast("int")).filter(F.col("word_rank") <= k).select(
        "place_name", "word_rank", "word", "n_occurrences"
    )


def approx_distinct_words_per_city(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Exact post count and estimated vocabulary size per place, from mergeable
    HyperLogLog sketches."""
    kept = se.with_tokens(se.kept_posts(posts(spark, folder)))
    n_posts = kept.groupBy("place_name").agg(F.count_distinct("post_id").alias("n_posts"))
    words = kept.select("place_name", F.explode("tokens").alias("word")).groupBy("place_name").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("word", lg_k)).cast("long").alias("n_words_est")
    )
    return n_posts.join(words, on="place_name", how="left").select(
        "place_name", "n_posts", F.coalesce("n_words_est", F.lit(0)).cast("long").alias("n_words_est")
    )


def post_geo_nearest_city(spark: SparkSession, folder: str) -> DataFrame:
    """Every post with a shared, in-range position and the gazetteer city
    nearest to it, next to the place the post is tagged with.

    ``name_matches`` compares the tag's city part (up to the first comma) with
    the nearest city's name, ``country_matches`` the tag's country code with the
    city's; both are null when a side is missing. Tags and positions disagree
    where a place is a region, a namesake in another state or a point far from
    any listed city.
    """
    cols = ["post_id", "place_name", "place_type", "country_code", "lat", "lon"]
    p = posts(spark, folder).filter(valid_position("lat", "lon")).select(*cols).distinct()
    p = p.withColumnRenamed("country_code", "post_country_code")
    located = nearest_city(p, read_table(spark, folder, "cities"))
    return located.select(
        "post_id",
        "place_name",
        "place_type",
        "post_country_code",
        "lat",
        "lon",
        "city_id",
        "city_name",
        F.col("country_code").alias("city_country_code"),
        "dist_km",
        (city_label("place_name") == F.col("city_name")).alias("name_matches"),
        (F.col("post_country_code") == F.col("country_code")).alias("country_matches"),
    )

