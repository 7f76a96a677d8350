"""Tab-separated text input and output.

Tabs and line feeds are the only syntax: quote marks are data, so a text that
opens a quote and never closes it cannot swallow the following fields. The
writer refuses fields holding a tab or a line break, since unquoted TSV has no
way to represent them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trailmix.sources.schemas import CHECKINS_RAW, CITIES, POSTS, TEXT_LINES, WORD_LIST

#: The fields of each text feed, in file order. Ids that a feed lacks are added when it is read.
TEXT_FIELDS = {
    "checkins": list(CHECKINS_RAW.fields),
    "cities": [f for f in CITIES.fields if f.name != "city_id"],
    "posts": [f for f in POSTS.fields if f.name != "post_id"],
    "positive_words": [f for f in WORD_LIST.fields if f.name != "line_no"],
    "negative_words": [f for f in WORD_LIST.fields if f.name != "line_no"],
    "text_lines": [f for f in TEXT_LINES.fields if f.name != "line_id"],
}


def read_fields(spark: SparkSession, path: str, fields: list[T.StructField], header: bool = False) -> DataFrame:
    """Every field of a text file as written, one row per line.

    With ``header``, every line equal to the tab-separated names is dropped, so headers
    repeated by concatenated files go too. They are recognised by content, not position,
    which works on every file and split. A line with another number of fields fails the read.
    """
    lines = spark.read.option("lineSep", "\n").text(path)
    names = [f.name for f in fields]
    if header:
        lines = lines.filter(F.col("value") != F.lit("\t".join(names)))
    if len(names) == 1:  # a whole line is one field
        return lines.toDF(*names)
    parts = F.split("value", "\t", -1)
    message = F.concat(F.lit(f"expected {len(names)} fields: "), F.substring("value", 1, 80))
    checked = lines.select(F.when(F.size(parts) == len(names), parts).otherwise(F.raise_error(message).cast("array<string>")).alias("parts"))
    return checked.select(*[F.col("parts")[k].alias(n) for k, n in enumerate(names)])


def typed_fields(df: DataFrame, fields: list[T.StructField]) -> DataFrame:
    """Cast text fields to the declared types; a number that does not parse becomes null."""
    cast = lambda f: F.col(f.name) if isinstance(f.dataType, T.StringType) else F.expr(f"try_cast(`{f.name}` as {f.dataType.simpleString()})")
    return df.select(*[cast(f).alias(f.name) for f in fields])


def read_checkins_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Raw check-ins from TSV with header lines. ``utc_time`` stays text; validation
    happens in the ingest step."""
    fields = TEXT_FIELDS["checkins"]
    return typed_fields(read_fields(spark, path, fields, header=True), fields)


def read_cities_tsv(spark: SparkSession, path: str) -> DataFrame:
    """City gazetteer from headerless TSV: ``name, lat, lon, country_code, country_name, type``.

    ``city_id`` is a stable hash of the row, so ties between cities at one point break
    the same way on every run.
    """
    fields = TEXT_FIELDS["cities"]
    cities = typed_fields(read_fields(spark, path, fields), fields)
    return cities.select(F.xxhash64(*cities.columns).alias("city_id"), "*")


def read_posts_tsv(spark: SparkSession, path: str) -> DataFrame:
    """Posts from headerless TSV with 13 fields (``epoch_ms`` first, no id).

    ``post_id`` is a stable hash of the whole line, so repeated deliveries of one post
    share an id.
    """
    fields = TEXT_FIELDS["posts"]
    raw = read_fields(spark, path, fields)
    ids = raw.select(F.xxhash64(*raw.columns).cast("string").alias("post_id"), "*")
    return typed_fields(ids, POSTS.fields)


def read_word_list_text(spark: SparkSession, path: str) -> DataFrame:
    """A word list with one entry per line, numbered from 1 in file order."""
    lines = read_fields(spark, path, TEXT_FIELDS["positive_words"]).withColumn("_pos", F.monotonically_increasing_id())
    # A word list is a small fixed table, so one task can number it.
    return lines.select(F.row_number().over(Window.orderBy("_pos")).cast("long").alias("line_no"), "word")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file as ``line_id, line``; ids are unique, not consecutive."""
    return read_fields(spark, path, TEXT_FIELDS["text_lines"]).select(F.monotonically_increasing_id().alias("line_id"), "line")


class UnsafeFieldError(ValueError):
    """A field holds a tab or a line break and cannot be written as unquoted TSV."""


_UNSAFE_MARK = "unsafe TSV field"


def _guarded(df: DataFrame) -> DataFrame:
    """The same rows, failing the job at the first string field holding a tab,
    CR or LF, so the check costs no extra pass over the data."""
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            msg = F.concat(F.lit(f"{_UNSAFE_MARK} in column {f.name}: "), F.substring(c, 1, 80))
            c = F.when(c.rlike("[\t\r\n]"), F.raise_error(msg).cast("string")).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_tsv(df: DataFrame, path: str, columns: list[str] | None = None, header: list[str] | None = None, order: list[str] | None = None) -> None:
    """Write ``columns`` of ``df`` (all by default) as tab-separated text in ``order``,
    replacing earlier output.

    ``header`` renames the columns in the header line. Nulls are written empty. A field
    holding a tab or a line break fails the write with ``UnsafeFieldError``. Several tasks
    write part files that follow each other in order; the header line sorts before all
    rows, so it stands once, at the top of the first.
    """
    columns = columns or df.columns
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in columns]
    keys = [F.col(c).alias(f"key_{k}") for k, c in enumerate(order or columns)]
    rows = _guarded(df).select(F.lit(1).alias("body"), *keys, F.concat_ws("\t", *text).alias("value"))
    top = df.sparkSession.createDataFrame([(0, "\t".join(header or columns))], "body int, value string")
    lines = rows.unionByName(top, allowMissingColumns=True).orderBy("body", *[f"key_{k}" for k in range(len(keys))])
    try:
        lines.select("value").write.mode("overwrite").text(path)
    except Exception as err:
        if _UNSAFE_MARK in str(err):
            raise UnsafeFieldError(str(err).split(_UNSAFE_MARK, 1)[1].split("\n", 1)[0].strip()) from None
        raise
