"""Word counting over lines of text.

Words are split at every single space; nothing else separates, and the empty
word produced by leading, trailing or doubled spaces is counted like any
other. Counting uses a hash aggregate with map-side combining, so very
frequent words are pre-summed in every task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trailmix.functions.text import space_words


def exploded_words(lines: DataFrame, line: str = "line") -> DataFrame:
    """One row per space-separated word."""
    return lines.select(F.explode(space_words(line)).alias("word"))


def word_counts(lines: DataFrame, line: str = "line") -> DataFrame:
    """``word, count`` over all lines."""
    return exploded_words(lines, line).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_words(counts: DataFrame, k: int = 100, count_col: str = "count") -> DataFrame:
    """The ``k`` most frequent words, ties broken by word (code point order)."""
    order = [F.col(count_col).desc(), F.col("word").asc()]
    best = counts.orderBy(*order).limit(k)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("word_rank"), "word", count_col)
