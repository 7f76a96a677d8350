"""Declared schemas of the raw inputs. Nothing is inferred."""

from __future__ import annotations

from pyspark.sql import types as T

CHECKINS_RAW = T.StructType(
    [
        T.StructField("checkin_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("session_id", T.StringType()),
        T.StructField("utc_time", T.StringType()),
        T.StructField("tz_offset_min", T.IntegerType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
    ]
)

CITIES = T.StructType(
    [
        T.StructField("city_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("country_name", T.StringType()),
        T.StructField("type", T.StringType()),
    ]
)

WORD_LIST = T.StructType([T.StructField("line_no", T.LongType()), T.StructField("word", T.StringType())])

POSTS = T.StructType(
    [
        T.StructField("post_id", T.LongType()),
        T.StructField("epoch_ms", T.LongType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("place_type", T.StringType()),
        T.StructField("place_name", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("screen_name", T.StringType()),
        T.StructField("utc_offset_s", T.IntegerType()),
        T.StructField("user_count", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

TEXT_LINES = T.StructType([T.StructField("line_id", T.LongType()), T.StructField("line", T.StringType())])

BY_TABLE = {
    "checkins": CHECKINS_RAW,
    "cities": CITIES,
    "positive_words": WORD_LIST,
    "negative_words": WORD_LIST,
    "posts": POSTS,
    "text_lines": TEXT_LINES,
}

CHECKIN_COLUMNS = [f.name for f in CHECKINS_RAW.fields]
POST_COLUMNS = [f.name for f in POSTS.fields]
