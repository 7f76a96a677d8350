"""Word counts over lines of text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.functions.text import fold_ascii_case
from trailmix.operators import words as wo
from trailmix.session import write_table
from trailmix.sources.tables import read_table

#: A word of the search index: letters, marks and numbers of any script.
INDEXED_WORD = r"[\p{L}\p{M}\p{N}]+"

# Reference SQL (DuckDB): occurrences of every space-separated word.
WORD_COUNT_SQL = """
SELECT word, count(*) AS count FROM (SELECT unnest(string_split(line, ' ')) AS word FROM text_lines) GROUP BY word
"""

# Reference SQL (DuckDB): the 100 most frequent words, ties by word.
TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS word_rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""

# Reference SQL (DuckDB): the search index with its BM25 weights.
TEXT_SEARCH_INDEX_SQL = rf"""
WITH l AS (SELECT line_id, regexp_extract_all(translate(line, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '{INDEXED_WORD}') AS words FROM text_lines),
t AS (SELECT count(*) AS n, avg(len(words)) AS mean FROM l),
w AS (SELECT line_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS pos FROM l),
p AS (SELECT word, line_id, any_value(size) AS size, list(CAST(pos AS INTEGER) ORDER BY pos) AS positions FROM w GROUP BY word, line_id)
SELECT word, line_id, positions, count(*) OVER (PARTITION BY word) AS n_lines,
       ln(1 + (n - n_lines + 0.5) / (n_lines + 0.5)) * len(positions) * 2.2 / (len(positions) + 1.2 * (0.25 + 0.75 * size / mean)) AS weight
FROM p, t
"""


def lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "text_lines")


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of every word, splitting at single spaces and counting empty words."""
    return wo.word_counts(lines(spark, folder))


def top_words(spark: SparkSession, folder: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words."""
    return wo.top_words(wo.word_counts(lines(spark, folder)), k)


def approx_frequent_words(spark: SparkSession, folder: str, share: float = 0.001) -> DataFrame:
    """Words making up at least ``share`` of all words, with their counts.

    Counts come from a map-side-combined aggregate, so they are exact; only the
    total (a single number) is brought to the driver to set the threshold.
    """
    counts = wo.word_counts(lines(spark, folder)).cache()
    total = counts.agg(F.sum("count")).first()[0] or 0
    threshold = share * total
    return counts.filter(F.col("count") >= F.lit(threshold)).select("word", F.col("count").cast("long").alias("count_est"))


def text_search_index(spark: SparkSession, folder: str, k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """Where each word stands in each line, with the BM25 weight that ranks lines found
    for a search; written as a table. Every word is indexed, however common."""
    split = lines(spark, folder).select("line_id", F.regexp_extract_all(fold_ascii_case("line"), F.lit(INDEXED_WORD), 0).alias("words"))
    total = split.agg(F.count(F.lit(1)).alias("lines"), F.avg(F.size("words")).alias("mean")).first()
    each = split.select("line_id", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
    found = each.groupBy("word", "line_id").agg(F.sort_array(F.collect_list(F.col("at") + 1)).alias("positions"), F.first("size").alias("size"))
    found = write_table(found, "word_places")
    found = found.join(found.groupBy("word").agg(F.count(F.lit(1)).alias("n_lines")), "word")
    times, n = F.size("positions"), F.col("n_lines")
    rarity = F.log(1 + (total["lines"] - n + 0.5) / (n + 0.5))
    weight = rarity * times * (k1 + 1) / (times + k1 * (1 - b + b * F.col("size") / F.lit(total["mean"])))
    return write_table(found.select("word", "line_id", "positions", "n_lines", weight.alias("weight")), "text_search_index")
