"""Loading the raw text files into typed tables that every other job can read.

A folder of text files holds ``checkins.tsv`` (with header lines), ``cities.tsv``,
``posts.tsv``, ``positive_words.txt``, ``negative_words.txt`` and ``text_lines.txt``; each
may also be a folder of part files. After loading, pass the folder of typed tables to any
job: ``checkin_jobs.checkin_ingest(spark, loaded)``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmix.session import work_path
from trailmix.sources import tsv
from trailmix.sources.tables import table_path

#: The file of each feed and what reads it.
FILES = {
    "checkins": ("checkins.tsv", tsv.read_checkins_tsv),
    "cities": ("cities.tsv", tsv.read_cities_tsv),
    "posts": ("posts.tsv", tsv.read_posts_tsv),
    "positive_words": ("positive_words.txt", tsv.read_word_list_text),
    "negative_words": ("negative_words.txt", tsv.read_word_list_text),
    "text_lines": ("text_lines.txt", tsv.read_text_lines),
}

# Reference SQL (DuckDB) for one text column and one number column of a feed; values are
# compared as the text files hold them.
_TEXT_COLUMN_SQL = """
SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS n_rows, count(nullif({column}, '')) AS n_filled,
       count(DISTINCT nullif(regexp_replace({column}, '[\\t\\n\\r]', ' ', 'g'), '')) AS n_distinct FROM {feed}
"""
_NUMBER_COLUMN_SQL = """
SELECT '{feed}' AS feed, '{column}' AS column_name, count(*) AS n_rows, count({column}) AS n_filled, count(DISTINCT {column}) AS n_distinct FROM {feed}
"""
RAW_FILE_REPORT_SQL = "UNION ALL".join(
    (_TEXT_COLUMN_SQL if isinstance(f.dataType, T.StringType) else _NUMBER_COLUMN_SQL).format(feed=feed, column=f.name)
    for feed, fields in tsv.TEXT_FIELDS.items()
    for f in fields
)


def load_text_files(spark: SparkSession, folder: str) -> str:
    """Write one typed table per text file of ``folder``; returns the folder of the tables."""
    loaded = work_path(spark, "loaded", uuid.uuid4().hex)
    for feed, (file, read) in FILES.items():
        read(spark, f"{folder.rstrip('/')}/{file}").write.parquet(table_path(loaded, feed))
    return loaded


def text_file_report(spark: SparkSession, folder: str) -> DataFrame:
    """What arrived in each column of the text files: ``feed, column_name, n_rows,
    n_filled, n_distinct``.

    A value is filled if it isn't empty in the file. Text counts as distinct exactly,
    numbers by value; a filled value that isn't a number counts as the text it is.
    """
    values = None
    for feed, fields in tsv.TEXT_FIELDS.items():
        rows = tsv.read_fields(spark, f"{folder.rstrip('/')}/{FILES[feed][0]}", fields, header=feed == "checkins")
        columns = []
        for f in fields:
            value = F.nullif(F.col(f.name), F.lit(""))
            if not isinstance(f.dataType, T.StringType):
                # Adding zero turns a negative zero into zero.
                value = F.coalesce(F.expr(f"cast(try_cast(`{f.name}` as {f.dataType.simpleString()}) + 0 as string)"), value)
            columns.append(F.struct(F.lit(f.name).alias("column_name"), value.alias("value"), F.lit(1).alias("n")))
        # A file without lines is reported too.
        none = [F.struct(F.lit(f.name).alias("column_name"), F.lit(None).cast("string").alias("value"), F.lit(0).alias("n")) for f in fields]
        parts = [df.select(F.lit(feed).alias("feed"), F.inline(F.array(*c))) for df, c in ((rows, columns), (spark.range(1), none))]
        values_here = parts[0].union(parts[1])
        values = values_here if values is None else values.union(values_here)
    # Equal values are combined before the shuffle, so a column of few values costs little.
    counts = values.groupBy("feed", "column_name", "value").agg(F.sum("n").alias("n"))
    return counts.groupBy("feed", "column_name").agg(
        F.sum("n").alias("n_rows"), F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).alias("n_filled"), F.count("value").alias("n_distinct")
    )


def raw_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the text files of ``folder`` into typed tables and report what arrived."""
    load_text_files(spark, folder)
    return text_file_report(spark, folder)
