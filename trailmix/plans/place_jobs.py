"""Jobs about places: anonymous counts, forecasts of activity, travel between cities by
size and distance, and regions of like sentiment."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.functions.geo import haversine_km, valid_position
from trailmix.operators import sentiment as se
from trailmix.operators.medians import exact_medians
from trailmix.operators.nearby import places_within
from trailmix.plans import checkin_jobs as cj
from trailmix.plans import post_jobs as pj
from trailmix.session import write_table

#: Shares of its weight that a week keeps in the next one, as tried by the forecast.
FADING = (0.5, 0.8, 0.95)


def anonymous_checkin_release(spark: SparkSession, folder: str, min_users: int = 10) -> DataFrame:
    """Check-in counts by place and time in which every figure covers ``min_users`` users.

    Groups of a city and day that are large enough are published; the rows of the others go
    on to city and month, then country and month, then country. The view
    ``withheld_checkins`` says how many rows are in no group.
    """
    located = cj.located(cj.clean_rows(spark, folder), spark, folder)
    rest = located.groupBy("country_code", "city_id", F.to_date("local_time").alias("period_start"), "user_id").agg(F.count(F.lit(1)).alias("n"))
    released = None
    for level, keys in enumerate((["country_code", "city_id", "period_start"], ["country_code", "city_id", "period_start"], ["country_code", "period_start"], ["country_code"]), 1):
        if level == 2:
            rest = rest.withColumn("period_start", F.trunc("period_start", "month"))
        # One row per user and group, so users are counted without a distinct.
        rest = write_table(rest.groupBy(*keys, "user_id").agg(F.sum("n").alias("n")), "unreleased")
        large = rest.groupBy(*keys).agg(F.sum("n").alias("n_checkins"), F.count(F.lit(1)).alias("n_users")).filter(F.col("n_users") >= min_users)
        found = large.select(
            F.lit(level).alias("level"), "country_code",
            (F.col("city_id") if "city_id" in keys else F.lit(None)).cast("long").alias("city_id"),
            (F.col("period_start") if "period_start" in keys else F.lit(None)).cast("date").alias("period_start"),
            "n_checkins", "n_users",
        )
        released = found if released is None else released.unionByName(found)
        rest = rest.join(large.select(*keys), keys, "left_anti")
    write_table(rest.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_checkins")), "withheld_checkins").createOrReplaceTempView("withheld_checkins")
    return write_table(released, "checkin_release")


def city_gravity_model(spark: SparkSession, folder: str) -> DataFrame:
    """Moves between cities next to what their sizes and distance let expect, by least
    squares on logarithms. The view ``gravity_coefficients`` holds the fit."""
    located = write_table(cj.located(cj.valid_rows(spark, folder), spark, folder), "checkins_located_valid")
    centres = cj.cities(spark, folder).select("city_id", "lat", "lon")
    sizes = located.groupBy("city_id").agg(F.count(F.lit(1)).alias("size")).join(centres, "city_id")
    end = lambda name: sizes.select(*[F.col(c).alias(f"{name}_{c}") for c in ("city_id", "size", "lat", "lon")])
    pairs = cj.city_moves(located.distinct()).select("from_city_id", "to_city_id", "n_moves").join(end("from"), "from_city_id").join(end("to"), "to_city_id")
    pairs = write_table(pairs.withColumn("km", haversine_km("from_lat", "from_lon", "to_lat", "to_lon")), "city_pairs")

    known = {"size_from": F.log("from_size"), "size_to": F.log("to_size"), "km": F.log("km")}
    columns = [*known.values(), F.log("n_moves")]
    sums = pairs.agg(*[F.avg(c) for c in columns], *[F.covar_pop(a, b) for a in columns for b in columns]).first()
    if sums[0] is None:  # no moves
        means, slopes = np.zeros(4), np.zeros(3)
    else:
        means, spread = np.array(sums[:4]), np.array(sums[4:]).reshape(4, 4)
        # Where several fits are equally good, the pseudoinverse takes one of them.
        slopes = np.linalg.pinv(spread[:3, :3], rcond=1e-10, hermitian=True) @ spread[:3, 3]
    level = float(means[3] - means[:3] @ slopes)
    report = spark.range(1).select(F.lit(level).alias("level"), *[F.lit(float(s)).alias(n) for n, s in zip(known, slopes, strict=True)])
    report.createOrReplaceTempView("gravity_coefficients")
    expected = F.exp(sum((c * float(s) for c, s in zip(known.values(), slopes, strict=True)), F.lit(level)))
    return pairs.select("from_city_id", "to_city_id", "n_moves", "km", expected.alias("expected_moves"), (F.col("n_moves") / expected).alias("ratio"))


def daily_forecasts(daily: DataFrame, first: date, days: int) -> DataFrame:
    """``country_code, local_date, n_naive, forecasts`` for ``days`` days from ``first`` on,
    learned from the days before it in ``daily`` (``country_code, local_date, n_users``).

    ``forecasts`` are means over earlier weeks that fade by each share of ``FADING``: first
    of the same weekday, then of all days. ``n_naive`` repeats the last week.
    """
    age = F.date_diff(F.lit(first), F.col("local_date"))
    past = daily.filter(F.col("local_date") < F.lit(first)).select("country_code", "n_users", age.alias("age"), F.pmod(-age, F.lit(7)).alias("day"), F.floor((age - 1) / 7).alias("week"))
    faded = [F.sum(F.col("n_users") * F.pow(F.lit(share), F.col("week"))) for share in FADING]
    whole = [(1 - F.pow(F.lit(share), F.max("week") + 1)) / (1 - share) for share in FADING]
    countries = past.groupBy("country_code").agg(F.array(*whole).alias("whole"), F.array(*[s / 7 for s in faded]).alias("any_day"))
    weekdays = past.groupBy("country_code", "day").agg(F.array(*faded).alias("same_day"), F.sum(F.when(F.col("age") <= 7, F.col("n_users"))).alias("n_naive"))
    ahead = countries.withColumn("ahead", F.explode(F.sequence(F.lit(0), F.lit(days - 1)))).withColumn("day", F.col("ahead") % 7)
    share = lambda total, weeks: total / weeks
    same_day = F.coalesce("same_day", F.array(*[F.lit(0.0)] * len(FADING)))
    return ahead.join(weekdays, ["country_code", "day"], "left").select(
        "country_code", F.date_add(F.lit(first), F.col("ahead")).alias("local_date"), F.coalesce("n_naive", F.lit(0)).alias("n_naive"),
        F.concat(F.zip_with(same_day, "whole", share), F.zip_with("any_day", "whole", share)).alias("forecasts"),
    )


def _beside_actual(daily: DataFrame, first: date, days: int) -> DataFrame:
    found = daily_forecasts(daily, first, days).join(daily, ["country_code", "local_date"], "left")
    return found.withColumn("n_users", F.coalesce("n_users", F.lit(0)))


def _best_forecast(daily: DataFrame, first: date, days: int) -> int:
    """Which of the forecasts came closest on the ``days`` days from ``first`` on."""
    errors = [F.sum(F.abs(F.col("n_users") - F.col("forecasts")[k])) for k in range(2 * len(FADING))]
    found = _beside_actual(daily, first, days).agg(*errors).first()
    return min(range(len(found)), key=lambda k: found[k] or 0.0)


def country_activity_forecast(spark: SparkSession, folder: str, days: int = 28) -> DataFrame:
    """Daily active users per country on the last ``days`` days, next to their forecast from
    the days before. The form of the forecast is the one that did best on as many days
    before those. The table and view ``activity_forecast`` hold the days after the data."""
    users = cj.located(cj.valid_rows(spark, folder), spark, folder).select("country_code", F.to_date("local_time").alias("local_date"), "user_id").distinct()
    daily = write_table(users.groupBy("country_code", "local_date").agg(F.count(F.lit(1)).alias("n_users")), "daily_users")
    last = daily.agg(F.max("local_date")).first()[0] or date(1970, 1, 1)
    first = last - timedelta(days=days - 1)
    pick = lambda k: F.col("forecasts")[k].alias("n_forecast")
    ahead = daily_forecasts(daily, last + timedelta(days=1), days).select("country_code", "local_date", pick(_best_forecast(daily, first, days)))
    write_table(ahead, "activity_forecast").createOrReplaceTempView("activity_forecast")
    best = _best_forecast(daily.filter(F.col("local_date") < F.lit(first)), first - timedelta(days=days), days)
    return _beside_actual(daily, first, days).select("country_code", "local_date", "n_users", "n_naive", pick(best))


def sentiment_hot_spots(spark: SparkSession, folder: str, max_km: float = 200.0) -> DataFrame:
    """US city places with the Getis-Ord Gi* score of their surroundings: how far the mean
    polarity within ``max_km`` lies from that of all places, in standard errors."""
    kept = se.kept_posts(pj.posts(spark, folder), require_offset=False).select("post_id", "place_name", "text", "lat", "lon").distinct()
    scored = se.with_polarity(se.with_tokens(kept), pj.lexicon(spark, folder)).select("place_name", "polarity", "lat", "lon")
    scored = write_table(scored, "scored_places")
    means = scored.groupBy("place_name").agg(F.count(F.lit(1)).alias("n_posts"), F.avg("polarity").alias("mean_polarity"))
    located = scored.filter(valid_position("lat", "lon"))
    # Cells of about a hundred metres.
    places = means.join(exact_medians(located, "place_name", "lat", 0.001), "place_name").join(exact_medians(located, "place_name", "lon", 0.001), "place_name")
    places = write_table(places, "sentiment_places")
    every = places.agg(F.count(F.lit(1)).alias("n"), F.avg("mean_polarity").alias("mean"), F.stddev_pop("mean_polarity").alias("spread"), (F.min("mean_polarity") < F.max("mean_polarity")).alias("differ")).first()
    near = places_within(places, "place_name", "mean_polarity", max_km).groupBy("place_name").agg(F.count(F.lit(1)).alias("n_near"), F.sum("near_value").alias("total"))
    n, w = every["n"], F.col("n_near")
    error = F.lit(every["spread"]) * F.sqrt((n * w - w * w) / max(n - 1, 1))
    score = F.when(F.lit(bool(every["differ"])) & (w < n), (F.col("total") - w * F.lit(every["mean"])) / error)
    return places.join(near, "place_name").select("place_name", "lat", "lon", "n_posts", "mean_polarity", "n_near", score.alias("z_score"))
