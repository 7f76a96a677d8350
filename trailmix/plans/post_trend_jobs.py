"""What is new in the posts: hashtags on the rise, and words that lean one way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmix.functions import timefmt as tf
from trailmix.functions.text import fold_ascii_case
from trailmix.operators import sentiment as se
from trailmix.plans import post_jobs as pj
from trailmix.session import write_table

#: A tag is a run of letters, marks, numbers and underscores of any script after a ``#``.
HASHTAG = r"#([\p{L}\p{M}\p{N}_]+)"


def trending_hashtags(spark: SparkSession, folder: str, k: int = 10, days: int = 7) -> DataFrame:
    """Per country and UTC day, the ``k`` hashtags whose posts rose most above their daily
    mean of the ``days`` before."""
    tags = pj.posts(spark, folder).select(
        "post_id", "country", tf.epoch_day("epoch_ms").alias("day"), F.explode(F.array_distinct(F.regexp_extract_all(fold_ascii_case("text"), F.lit(HASHTAG), 1))).alias("tag")
    )
    # Deliveries of one post are equal, so its tags count once however often it came.
    daily = tags.distinct().groupBy("country", "day", "tag").agg(F.count(F.lit(1)).alias("n_posts"))
    # The range runs over day numbers: days without posts are gaps that add nothing.
    before = F.sum("n_posts").over(Window.partitionBy("country", "tag").orderBy("day").rangeBetween(-days, -1))
    rising = daily.withColumn("n_before", F.coalesce(before, F.lit(0))).withColumn("surge", days * F.col("n_posts") - F.col("n_before")).filter("surge > 0")
    order = Window.partitionBy("country", "day").orderBy(F.desc("surge"), "tag")
    ranked = rising.withColumn("tag_rank", F.row_number().over(order)).filter(F.col("tag_rank") <= k)
    return ranked.select("country", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), "tag_rank", "tag", "n_posts", "n_before", "surge")


def lexicon_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Words on neither list by how much more they occur in positive than in negative
    English posts: smoothed log odds, and the same in standard errors."""
    english = pj.posts(spark, folder).filter(F.col("lang") == se.ENGLISH).select("post_id", "text").distinct()
    lexicon = pj.lexicon(spark, folder)
    leaning = se.with_polarity(se.with_tokens(english), lexicon).filter("polarity != 0")
    # The empty word stands for the post itself, so one pass counts words and posts.
    words = leaning.select("polarity", F.explode(F.array_append(F.array_distinct("tokens"), F.lit(""))).alias("word"))
    counts = words.groupBy("word").agg(F.count_if(F.col("polarity") == 1).alias("n_pos"), F.count_if(F.col("polarity") == -1).alias("n_neg"))
    counts = write_table(counts, "leaning_words")
    total = counts.filter("word = ''").first()
    p, n = (total["n_pos"], total["n_neg"]) if total else (0, 0)
    cells = [F.col("n_pos") + 0.5, p - F.col("n_pos") + 0.5, F.col("n_neg") + 0.5, n - F.col("n_neg") + 0.5]
    log_odds = F.log(cells[0] / cells[1]) - F.log(cells[2] / cells[3])
    error = F.sqrt(sum((1 / c for c in cells[1:]), 1 / cells[0]))
    new = counts.filter("word != ''").join(lexicon.select("word"), "word", "left_anti")
    return new.select("word", "n_pos", "n_neg", log_odds.alias("log_odds"), (log_odds / error).alias("z_score"))
