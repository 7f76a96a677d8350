"""Word-list sentiment of posts.

Posts are tokenized into lower-case a-z words. Each token equal to a positive
entry adds one to ``n_pos``, each token equal to a negative entry one to
``n_neg`` (repeated tokens count each time; a word on both lists adds to
both), and the polarity is the sign of ``n_pos - n_neg``. Entries are used as
written, so those holding capitals, digits, spaces or hyphens never match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trailmix.functions.text import letter_tokens

# Exact filter values for the sentiment reports: US city places, English posts.
US_COUNTRY = "United States"
CITY_PLACE = "city"
ENGLISH = "en"

# Word lists are fixed tables of some thousand entries, sent whole to every task. A longer
# one than this is some other table.
MOST_ENTRIES = 5_000_000


def lexicon_entries(positive: DataFrame, negative: DataFrame) -> DataFrame:
    """One row per distinct entry over both lists: ``word, is_pos, is_neg``.

    An entry is a non-empty line that does not start with ``;`` (comments).
    """

    def entries(df: DataFrame, pos: bool) -> DataFrame:
        keep = (F.col("word") != F.lit("")) & ~F.col("word").startswith(";")
        return df.filter(keep).select("word", F.lit(pos).alias("_p"), F.lit(not pos).alias("_n"))

    both = entries(positive, True).unionByName(entries(negative, False))
    return both.groupBy("word").agg(F.max("_p").alias("is_pos"), F.max("_n").alias("is_neg"))


def matchable(word_col: str = "word") -> F.Column:
    """True for entries a token can equal: non-empty and only the letters a-z."""
    return F.col(word_col).rlike("^[a-z]+$")


def kept_posts(posts: DataFrame, require_offset: bool = True) -> DataFrame:
    """English posts tagged with a US city (exact, case-sensitive comparisons)."""
    cond = (F.col("country") == F.lit(US_COUNTRY)) & (F.col("place_type") == F.lit(CITY_PLACE)) & (F.col("lang") == F.lit(ENGLISH))
    if require_offset:
        cond = cond & F.col("utc_offset_s").isNotNull()
    return posts.filter(cond)


def with_tokens(posts: DataFrame, text: str = "text", drop_last: bool = False) -> DataFrame:
    """Adds ``tokens`` (array of a-z words) and ``n_tokens``."""
    return posts.withColumn("tokens", letter_tokens(text, drop_last)).withColumn("n_tokens", F.size("tokens").cast("int"))


def word_sets(lexicon: DataFrame) -> tuple[list[str], list[str]]:
    """The positive and the negative entries that a token can equal."""
    rows = lexicon.filter(matchable()).select("word", "is_pos", "is_neg").limit(MOST_ENTRIES + 1).collect()
    if len(rows) > MOST_ENTRIES:
        raise ValueError(f"the word lists have more than {MOST_ENTRIES} entries")
    return [r.word for r in rows if r.is_pos], [r.word for r in rows if r.is_neg]


def listed(words: list[str]) -> str:
    """SQL condition that a token ``t`` is one of ``words`` (letters a-z only). Spark turns
    it into a hash-set lookup; as text, long lists reach it in one piece."""
    return f"t in ({', '.join(repr(w) for w in words)})" if words else "false"


def _count_in(tokens: str, words: list[str]) -> F.Column:
    return F.expr(f"cast(size(filter(`{tokens}`, t -> {listed(words)})) as int)")


def with_polarity(posts: DataFrame, lexicon: DataFrame, tokens: str = "tokens") -> DataFrame:
    """Adds ``n_pos, n_neg, polarity`` to posts that already carry ``tokens``.

    Each row is scored by itself, in the task that reads it, so repeated posts and
    streams need no key and nothing is shuffled.
    """
    pos, neg = word_sets(lexicon)
    out = posts.withColumn("n_pos", _count_in(tokens, pos)).withColumn("n_neg", _count_in(tokens, neg))
    return out.withColumn("polarity", F.signum(F.col("n_pos") - F.col("n_neg")).cast("int"))
