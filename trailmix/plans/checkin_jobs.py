"""Check-in jobs: ingest, nearest city, profiles, sessions and their rankings.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables as
``<name>.parquet``, and returns a DataFrame. "Valid" rows follow the ingest
rule in ``trailmix.operators.checkins``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trailmix.functions.geo import haversine_km
from trailmix.functions.timefmt import ntz_epoch_seconds
from trailmix.operators import checkins as ck
from trailmix.operators import sessions as ss
from trailmix.operators.cities import city_vectors, rejected_cities, valid_cities
from trailmix.operators.nearest import nearest_city
from trailmix.operators.ordered import null_safe_differs, with_previous
from trailmix.session import work_path, write_table
from trailmix.sources.schemas import CHECKIN_COLUMNS
from trailmix.sources.tables import read_table
from trailmix.sources.tsv import write_tsv

# Anchor-distance threshold and list length of the longest-session rankings.
MIN_SESSION_KM = 50.0
TOP_SESSIONS = 100
# Sessions need at least this many check-ins to enter the distance reports.
MIN_REPORT_CHECKINS = 4
# Columns and row order of the exported sessions.
EXPORT_COLUMNS = ["checkin_id", "user_id", "session_id", "time", "lat", "lon", "category", "subcategory", "session_rank"]
EXPORT_ORDER = ["session_rank", "utc_time", "checkin_id"]


# --- inputs -----------------------------------------------------------------


def raw_checkins(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "checkins")


def cities(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "cities")


def valid_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid check-ins, typed, with local time; repeats included."""
    return ck.valid_checkins(raw_checkins(spark, folder))


def clean_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Valid check-ins with exact repeats collapsed."""
    return ck.clean_checkins(raw_checkins(spark, folder))


def located(rows: DataFrame, spark: SparkSession, folder: str) -> DataFrame:
    """Rows with their nearest city (``city_id, city_name, country_code, country_name, dist_km``)."""
    return nearest_city(rows, cities(spark, folder))


def _write_and_reload(spark: SparkSession, df: DataFrame, name: str, view: str | None = None) -> DataFrame:
    """Write a table under the work folder and read it back; a view moves to the
    new copy once it is complete."""
    out = write_table(df, name)
    if view:
        out.createOrReplaceTempView(view)
    return out


# --- ingest -----------------------------------------------------------------


def checkin_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate and type raw check-ins, add local time, collapse exact repeats,
    quarantine rejected rows, write the clean table and register it as the SQL
    view ``checkins_clean``."""
    raw = raw_checkins(spark, folder)
    _write_and_reload(spark, ck.rejected_checkins(raw), "checkins_quarantine")
    return _write_and_reload(spark, ck.clean_checkins(raw), "checkins_clean", view="checkins_clean")


def invalid_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected raw rows, unchanged, each with the first rule it fails."""
    return ck.rejected_checkins(raw_checkins(spark, folder))


def city_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the gazetteer's coordinates, quarantine bad rows, write the city
    table and register it as the SQL view ``cities_clean``."""
    c = cities(spark, folder)
    _write_and_reload(spark, rejected_cities(c), "cities_quarantine")
    return _write_and_reload(spark, valid_cities(c), "cities_clean", view="cities_clean")


def city_unit_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """3-D coordinates of every valid city on a sphere of radius 6371 km."""
    return city_vectors(cities(spark, folder))


def checkin_city_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """Give every valid check-in (repeats included) its nearest city and write the
    located check-in table."""
    loc = located(valid_rows(spark, folder), spark, folder)
    out = loc.select("checkin_id", "user_id", "session_id", "city_id", "city_name", "country_code", "country_name", "dist_km")
    return _write_and_reload(spark, out, "checkins_located", view="checkins_located")


# --- profiles ---------------------------------------------------------------


def checkin_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct users, check-ins and sessions, and distinct countries and city
    names among the nearest cities, in one row.

    A row's nearest city depends only on its position, so the place counts are
    taken over the distinct positions (venues repeat, so there are far fewer)
    and the id counts over the rows without any city lookup. The two one-row
    results meet through a union and a final aggregate.
    """
    rows = valid_rows(spark, folder).select("user_id", "checkin_id", "session_id", "lat", "lon")
    ids = rows.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("checkin_id").alias("n_checkins"),
        F.count_distinct("session_id").alias("n_sessions"),
    )
    places = located(rows.select("lat", "lon").distinct(), spark, folder).agg(
        F.count_distinct("country_code").alias("n_countries"),
        F.count_distinct("city_name").alias("n_city_names"),
    )
    names = ["n_users", "n_checkins", "n_sessions", "n_countries", "n_city_names"]
    both = ids.unionByName(places, allowMissingColumns=True)
    return both.agg(*[F.max(c).alias(c) for c in names])


def geo_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """How many countries, city names and cities the check-ins reach, counted
    over the distinct positions (a row's nearest city depends only on them)."""
    loc = located(valid_rows(spark, folder).select("lat", "lon").distinct(), spark, folder)
    return loc.agg(
        F.count_distinct("country_code").alias("n_countries"),
        F.count_distinct("city_name").alias("n_city_names"),
        F.count_distinct("city_id").alias("n_cities"),
    )


def checkin_column_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct non-null values and nulls of every raw check-in column."""
    raw = raw_checkins(spark, folder)
    aggs = []
    for c in CHECKIN_COLUMNS:
        aggs += [F.count_distinct(c).alias(f"d_{c}"), (F.count(F.lit(1)) - F.count(c)).alias(f"n_{c}")]
    one = raw.agg(*aggs)
    pairs = ", ".join(f"'{c}', d_{c}, n_{c}" for c in CHECKIN_COLUMNS)
    return one.selectExpr(f"stack({len(CHECKIN_COLUMNS)}, {pairs}) as (column_name, n_distinct, n_null)")


def city_checkin_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins, users and sessions per nearest city."""
    loc = located(valid_rows(spark, folder), spark, folder)
    return loc.groupBy("city_id").agg(
        F.first("city_name").alias("city_name"),
        F.first("country_code").alias("country_code"),
        F.count(F.lit(1)).alias("n_checkins"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("session_id").alias("n_sessions"),
    )


def checkins_far_from_cities(spark: SparkSession, folder: str, min_km: float = 100.0) -> DataFrame:
    """Check-ins lying more than ``min_km`` from every city."""
    loc = located(clean_rows(spark, folder), spark, folder)
    return loc.filter(F.col("dist_km") > F.lit(min_km)).select("checkin_id", "user_id", "lat", "lon", "city_id", "dist_km")


def country_monthly_checkins(spark: SparkSession, folder: str) -> DataFrame:
    """Check-ins, users and sessions per country of the nearest city and local month."""
    loc = located(valid_rows(spark, folder), spark, folder)
    return loc.groupBy("country_code", F.trunc(F.to_date("local_time"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_checkins"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("session_id").alias("n_sessions"),
    )


def local_hour_category_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct check-ins per venue category and local hour, with the hour's share
    of the category."""
    rows = valid_rows(spark, folder)
    counts = rows.groupBy("category", F.hour("local_time").cast("int").alias("hour")).agg(
        F.count_distinct("checkin_id").alias("n_checkins")
    )
    total = F.sum("n_checkins").over(Window.partitionBy("category"))
    return counts.withColumn("share", F.col("n_checkins") / total)


def checkin_duplicates_report(spark: SparkSession, folder: str) -> DataFrame:
    """Ids delivered more than once, split into exact copies and conflicting versions."""
    raw = raw_checkins(spark, folder)
    others = [c for c in CHECKIN_COLUMNS if c != "checkin_id"]
    # Most ids come once; only the rows of the others are compared.
    repeated = raw.groupBy(F.col("checkin_id").alias("_id")).agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1")
    raw = raw.join(repeated, F.col("checkin_id").eqNullSafe(F.col("_id")), "left_semi")
    # One row per distinct version first (map-side combined), then per id.
    versions = raw.groupBy(*CHECKIN_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("\u0000null"))
    per_id = versions.groupBy("checkin_id").agg(
        F.sum("_n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_versions"),
        *[(F.min(text(c)) != F.max(text(c))).alias(f"_d_{c}") for c in others],
    )
    differing = F.filter(
        F.array(*[F.when(F.col(f"_d_{c}"), F.lit(c)) for c in sorted(others)]),
        lambda x: x.isNotNull(),
    )
    return per_id.filter(F.col("n_rows") > 1).select(
        "checkin_id", "n_rows", "n_versions", (F.col("n_versions") > 1).alias("conflicting"), differing.alias("differing_columns")
    )


# --- sessions ---------------------------------------------------------------


def session_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per session (repeats included) with the session's smallest user id."""
    return ss.session_lengths(valid_rows(spark, folder)).select("session_id", "user_id", "n_checkins")


def session_length_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per length with the natural log of the count."""
    return ss.length_histogram(ss.session_lengths(valid_rows(spark, folder)))


def session_trajectories(spark: SparkSession, folder: str) -> DataFrame:
    """Each session's rows gathered into one time-ordered list."""
    return ss.session_members(valid_rows(spark, folder))


def checkin_anchor_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid row with its session's first position and its distance from it."""
    geo = ss.session_geometry(valid_rows(spark, folder), path=False)
    return geo.select("checkin_id", "session_id", "utc_time", "lat", "lon", "anchor_lat", "anchor_lon", "km_from_anchor")


def checkin_step_distances(spark: SparkSession, folder: str) -> DataFrame:
    """Every valid row with the distance and seconds since the previous row of its session."""
    geo = ss.session_geometry(valid_rows(spark, folder), path=True)
    return geo.select("checkin_id", "session_id", "utc_time", "step_km", "step_s")


def anchor_stats(spark: SparkSession, folder: str) -> DataFrame:
    return ss.session_stats(valid_rows(spark, folder), path=False)


def session_distance_report(spark: SparkSession, folder: str, min_checkins: int = MIN_REPORT_CHECKINS) -> DataFrame:
    """Anchor distance of every session with at least ``min_checkins`` rows."""
    st = anchor_stats(spark, folder)
    return st.filter(F.col("n_checkins") >= min_checkins).select("session_id", "n_checkins", F.col("anchor_km").alias("distance_km"))


def session_path_distance_report(spark: SparkSession, folder: str, min_checkins: int = MIN_REPORT_CHECKINS) -> DataFrame:
    """Path length of every session with at least ``min_checkins`` rows."""
    st = ss.session_stats(valid_rows(spark, folder), path=True)
    return st.filter(F.col("n_checkins") >= min_checkins).select("session_id", "n_checkins", F.col("path_km").alias("distance_km"))


def top_sessions(spark: SparkSession, folder: str, k: int = TOP_SESSIONS, min_km: float = MIN_SESSION_KM) -> DataFrame:
    """The ``k`` sessions of greatest anchor distance among those of at least ``min_km``."""
    return ss.top_k(anchor_stats(spark, folder), "anchor_km", k, min_km, extra=("user_id",))


def sessions_over_50km(spark: SparkSession, folder: str, min_km: float = MIN_SESSION_KM) -> DataFrame:
    """Every session whose anchor distance reaches ``min_km``, with its time span."""
    st = anchor_stats(spark, folder)
    return st.filter(F.col("anchor_km") >= F.lit(min_km)).select(
        "session_id", "n_checkins", F.col("anchor_km").alias("distance_km"), "first_utc", "last_utc"
    )


def longest_sessions_by_path(spark: SparkSession, folder: str, k: int = TOP_SESSIONS, min_km: float = MIN_SESSION_KM) -> DataFrame:
    """The ``k`` sessions of greatest path length among those of at least ``min_km``."""
    st = ss.session_stats(valid_rows(spark, folder), path=True)
    return ss.top_k(st, "path_km", k, min_km)


def longest_sessions_export(
    spark: SparkSession, folder: str, out_path: str | None = None, k: int = TOP_SESSIONS, min_km: float = MIN_SESSION_KM
) -> DataFrame:
    """Write every row of the top sessions by anchor distance as TSV, with local
    times as text, ordered by rank, then time, then id; returns those rows."""
    rows = valid_rows(spark, folder)
    ranked = ss.top_k(ss.session_stats(rows, path=False), "anchor_km", k, min_km).select("session_id", "session_rank")
    # The ranking holds at most ``k`` rows: it is computed once, and the small
    # list is broadcast to pick the sessions' rows.
    top = spark.createDataFrame(ranked.collect(), ranked.schema)
    return export_sessions(rows, top, out_path or work_path(spark, "exports", "longest_sessions"))


def export_sessions(rows: DataFrame, top: DataFrame, path: str) -> DataFrame:
    """Write the rows of ranked sessions (a short list of ``session_id, session_rank``) in order."""
    picked = rows.join(F.broadcast(top), "session_id").withColumn("time", F.date_format("local_time", "yyyy-MM-dd HH:mm:ss"))
    write_tsv(picked, path, columns=EXPORT_COLUMNS, order=EXPORT_ORDER)
    return picked.orderBy(*EXPORT_ORDER).select(*EXPORT_COLUMNS)


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session: size, local start and end, duration, anchor and path
    distance, and countries crossed."""
    rows = valid_rows(spark, folder)
    st = ss.session_stats(rows, path=True)
    # Only the countries need the nearest city, so it is looked up once.
    countries = located(rows.select("session_id", "lat", "lon"), spark, folder).groupBy("session_id").agg(F.count_distinct("country_code").alias("n_countries"))
    return st.join(countries, on="session_id").select(
        "session_id",
        "user_id",
        "n_checkins",
        "first_local",
        "last_local",
        (ntz_epoch_seconds("last_utc") - ntz_epoch_seconds("first_utc")).cast("long").alias("duration_s"),
        "anchor_km",
        "path_km",
        "n_countries",
    )


def session_duration_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per whole hour of duration, with their mean size."""
    lengths = valid_rows(spark, folder).groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("utc_time").alias("t0"), F.max("utc_time").alias("t1")
    )
    hours = F.floor((ntz_epoch_seconds("t1") - ntz_epoch_seconds("t0")) / 3600).cast("long")
    return lengths.groupBy(hours.alias("hours")).agg(F.count(F.lit(1)).alias("n_sessions"), F.avg("n").alias("mean_checkins"))


def top_sessions_per_country(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The ``k`` sessions of greatest anchor distance per country of the anchor's nearest city."""
    geo = ss.session_geometry(valid_rows(spark, folder), path=False)
    st = geo.groupBy("session_id").agg(
        F.count(F.lit(1)).alias("n_checkins"),
        F.sum("km_from_anchor").alias("distance_km"),
        F.first("anchor_lat").alias("lat"),
        F.first("anchor_lon").alias("lon"),
    )
    st = located(st, spark, folder)
    w = Window.partitionBy("country_code").orderBy(F.col("distance_km").desc(), F.col("session_id").asc())
    # A row-number filter lets Spark keep only the best k per country in every
    # task before the shuffle, so a country holding most sessions is no hot spot.
    ranked = st.withColumn("session_rank", F.row_number().over(w).cast("int")).filter(F.col("session_rank") <= k)
    return ranked.select("country_code", "session_rank", "session_id", "n_checkins", "distance_km")


def longest_session_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's session of greatest anchor distance (ties to the lowest session id)
    and the user's number of sessions."""
    st = anchor_stats(spark, folder)
    best = F.min(F.struct((-F.col("anchor_km")).alias("neg_km"), F.col("session_id").alias("sid"), F.col("n_checkins").alias("n")))
    per_user = st.groupBy("user_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("n_sessions"))
    return per_user.select(
        "user_id",
        F.col("_b.sid").alias("session_id"),
        F.col("_b.n").alias("n_checkins"),
        (-F.col("_b.neg_km")).alias("distance_km"),
        "n_sessions",
    )


def user_activity_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: rows, distinct check-ins, sessions, active span, countries reached
    and the total anchor distance of the user's sessions."""
    rows = valid_rows(spark, folder)
    loc = located(rows, spark, folder)
    per_user = loc.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n_checkins"),
        F.count_distinct("checkin_id").alias("n_distinct_checkins"),
        F.count_distinct("session_id").alias("n_sessions"),
        F.min("utc_time").alias("first_utc"),
        F.max("utc_time").alias("last_utc"),
        F.count_distinct("country_code").alias("n_countries"),
    )
    km = ss.session_stats(rows, path=False).groupBy("user_id").agg(F.sum("anchor_km").alias("total_km"))
    return per_user.join(km, on="user_id", how="left").select(
        "user_id",
        "n_checkins",
        "n_distinct_checkins",
        "n_sessions",
        "first_utc",
        "last_utc",
        "n_countries",
        F.coalesce("total_km", F.lit(0.0)).alias("total_km"),
    )


def user_home_city(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's most visited nearest city (ties to the lowest city id) and its share."""
    return home_cities(located(clean_rows(spark, folder), spark, folder))


def home_cities(loc: DataFrame) -> DataFrame:
    """The same from check-ins that already have their nearest city."""
    pairs = loc.select("user_id", "checkin_id", "city_id", "city_name", "country_code").dropDuplicates(["user_id", "checkin_id", "city_id"])
    per_city = pairs.groupBy("user_id", "city_id").agg(
        F.count(F.lit(1)).alias("n_home"), F.first("city_name").alias("city_name"), F.first("country_code").alias("country_code")
    )
    best = per_city.groupBy("user_id").agg(
        F.min(F.struct((-F.col("n_home")).alias("neg"), "city_id", "city_name", "country_code", "n_home")).alias("_b")
    )
    totals = pairs.select("user_id", "checkin_id").distinct().groupBy("user_id").agg(F.count(F.lit(1)).alias("n_total"))
    return best.join(totals, on="user_id").select(
        "user_id",
        F.col("_b.city_id").alias("city_id"),
        F.col("_b.city_name").alias("city_name"),
        F.col("_b.country_code").alias("country_code"),
        F.col("_b.n_home").alias("n_home"),
        "n_total",
        (F.col("_b.n_home") / F.col("n_total")).alias("home_share"),
    )


def user_radius_of_gyration(spark: SparkSession, folder: str) -> DataFrame:
    """Per user: centre of the check-ins on the sphere and the root mean square
    great-circle distance from it."""
    rows = valid_rows(spark, folder)
    la, lo = F.radians("lat"), F.radians("lon")
    # Rows of one user are spread over pieces by position, so no task holds them all.
    piece = F.pmod(F.xxhash64("lat", "lon"), F.lit(256)).alias("piece")
    vec = rows.select("user_id", piece, "lat", "lon", (F.cos(la) * F.cos(lo)).alias("ux"), (F.cos(la) * F.sin(lo)).alias("uy"), F.sin(la).alias("uz"))
    pieces = vec.groupBy("user_id", "piece").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(c) for c in ("ux", "uy", "uz")])
    n = F.sum("n")
    centre = pieces.groupBy("user_id").agg(n.alias("n_checkins"), (F.sum("ux") / n).alias("mx"), (F.sum("uy") / n).alias("my"), (F.sum("uz") / n).alias("mz"))
    norm = F.sqrt(F.col("mx") ** 2 + F.col("my") ** 2 + F.col("mz") ** 2)
    centre = centre.withColumn("_ok", norm >= F.lit(1e-12))
    centre = centre.withColumn("centre_lat", F.when(F.col("_ok"), F.degrees(F.asin(F.col("mz") / norm))))
    clon = F.degrees(F.atan2(F.col("my"), F.col("mx")))
    centre = centre.withColumn("centre_lon", F.when(F.col("_ok"), F.when(clon <= -180.0, clon + 360.0).otherwise(clon)))
    centres = pieces.select("user_id", "piece").join(centre.select("user_id", "centre_lat", "centre_lon"), on="user_id")
    joined = vec.join(centres, on=["user_id", "piece"])
    sq = joined.select("user_id", "piece", F.pow(haversine_km("lat", "lon", "centre_lat", "centre_lon"), 2).alias("d2"))
    sums = sq.groupBy("user_id", "piece").agg(F.sum("d2").alias("d2"), F.count("d2").alias("n"))
    ms = sums.groupBy("user_id").agg((F.sum("d2") / F.nullif(F.sum("n"), F.lit(0))).alias("ms"))
    return centre.join(ms, on="user_id").select(
        "user_id", "n_checkins", "centre_lat", "centre_lon", F.when(F.col("_ok"), F.sqrt("ms")).alias("radius_km")
    )


# --- sequences within sessions and users ------------------------------------


def category_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """How often one venue category follows another within a session."""
    rows = clean_rows(spark, folder)
    prev = with_previous(rows, "session_id", ["utc_time", "checkin_id", "category"], ["category"])
    pairs = prev.filter(F.col("_prev").isNotNull()).select(F.col("_prev.category").alias("from_category"), F.col("category").alias("to_category"))
    counts = pairs.groupBy("from_category", "to_category").agg(F.count(F.lit(1)).alias("n_transitions"))
    total = F.sum("n_transitions").over(Window.partitionBy("from_category"))
    return counts.withColumn("probability", F.col("n_transitions") / total)


def session_dwell_times(spark: SparkSession, folder: str) -> DataFrame:
    """Time spent at each venue category per session: every check-in's gap to
    the next check-in of its session, summed per ``(session_id, category)``.

    ``n_checkins`` counts the category's rows, ``n_timed`` those followed by
    another check-in (a session's last row has no known end); the seconds are
    summed and averaged over the timed rows only.
    """
    rows = clean_rows(spark, folder)
    prev = with_previous(rows, "session_id", ["utc_time", "checkin_id", "category"], ["category", "utc_time"])
    gap = ntz_epoch_seconds("utc_time") - ntz_epoch_seconds("_prev.utc_time")
    timed = prev.filter(F.col("_prev").isNotNull()).groupBy("session_id", F.col("_prev.category").alias("_pc")).agg(
        F.count(F.lit(1)).alias("n_timed"), F.sum(gap).alias("dwell_seconds")
    )
    counts = rows.groupBy("session_id", "category").agg(F.count(F.lit(1)).alias("n_checkins"))
    cond = (counts["session_id"] == timed["session_id"]) & counts["category"].eqNullSafe(timed["_pc"])
    return counts.join(timed, on=cond, how="left").select(
        counts["session_id"],
        "category",
        "n_checkins",
        F.coalesce("n_timed", F.lit(0)).alias("n_timed"),
        "dwell_seconds",
        (F.col("dwell_seconds") / F.col("n_timed")).alias("mean_dwell_seconds"),
    )


def city_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Origin-destination counts of moves between nearest cities within sessions."""
    loc = located(clean_rows(spark, folder), spark, folder)
    # Finding the previous row reads the rows twice; their cities are looked up once.
    return city_moves(write_table(loc.select("session_id", "user_id", "utc_time", "checkin_id", "city_id", "country_code"), "checkin_cities"))


def city_moves(loc: DataFrame) -> DataFrame:
    """``city_transitions`` of located check-ins."""
    prev = with_previous(loc, "session_id", ["utc_time", "checkin_id", "city_id"], ["city_id", "country_code"])
    moves = prev.filter(F.col("_prev").isNotNull() & (F.col("_prev.city_id") != F.col("city_id")))
    per_user = moves.groupBy(F.col("_prev.city_id").alias("from_city_id"), F.col("city_id").alias("to_city_id"), "user_id").agg(
        F.count(F.lit(1)).alias("_n"), F.first("_prev.country_code").alias("from_country"), F.first("country_code").alias("to_country")
    )
    return per_user.groupBy("from_city_id", "to_city_id").agg(
        F.first("from_country").alias("from_country"),
        F.first("to_country").alias("to_country"),
        F.sum("_n").alias("n_moves"),
        F.count(F.lit(1)).alias("n_users"),
    )


def cross_border_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions whose rows fall in more than one country, with the countries in visiting order."""
    loc = located(valid_rows(spark, folder), spark, folder)
    # The rows are read three times below; their countries are looked up once.
    loc = write_table(loc.select("session_id", "user_id", "utc_time", "checkin_id", "country_code"), "checkin_countries")
    prev = with_previous(loc, "session_id", ["utc_time", "checkin_id", "country_code"], ["country_code"])
    entered = prev.filter(F.col("_prev").isNull() | null_safe_differs(F.col("_prev.country_code"), F.col("country_code")))
    # Only the rows where the country changes are gathered, not whole sessions.
    order = entered.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("utc_time", "checkin_id", "country_code"))).alias("_e"))
    stats = loc.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"), F.count(F.lit(1)).alias("n_checkins"), F.count_distinct("country_code").alias("n_countries")
    )
    return (
        stats.filter(F.col("n_countries") >= 2)
        .join(order, on="session_id")
        .select("session_id", "user_id", "n_checkins", "n_countries", F.transform("_e", lambda e: e["country_code"]).alias("countries"))
    )


def sessions_by_time_gap(spark: SparkSession, folder: str, gap_seconds: int = 21600, chunk_seconds: int = 3600) -> DataFrame:
    """Re-split each user's rows into sessions wherever more than ``gap_seconds`` pass."""
    rows = clean_rows(spark, folder)
    prev = with_previous(rows, "user_id", ["utc_time", "checkin_id"], ["utc_time"], chunk_seconds=chunk_seconds)
    gap = ntz_epoch_seconds("utc_time") - ntz_epoch_seconds("_prev.utc_time")
    flagged = prev.withColumn("_start", F.when(F.col("_prev").isNull() | (gap > gap_seconds), 1).otherwise(0))
    # Session number = starts so far: starts in earlier pieces (from one summary
    # row per piece) plus a running count within the piece.
    per_piece = flagged.groupBy("user_id", "_chunk").agg(F.sum("_start").alias("_s"))
    before = F.sum("_s").over(Window.partitionBy("user_id").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1))
    per_piece = per_piece.select("user_id", "_chunk", F.coalesce(before, F.lit(0)).alias("_base"))
    # Rows sharing a time always share a session; a range frame over the time
    # gives them one number whatever order the tie takes.
    within = F.sum("_start").over(
        Window.partitionBy("user_id", "_chunk").orderBy("utc_time").rangeBetween(Window.unboundedPreceding, 0)
    )
    numbered = flagged.join(per_piece, on=["user_id", "_chunk"]).withColumn("gap_session_no", (F.col("_base") + within).cast("int"))
    return numbered.groupBy("user_id", "gap_session_no").agg(
        F.min("utc_time").alias("start_utc"),
        F.max("utc_time").alias("end_utc"),
        F.count(F.lit(1)).alias("n_checkins"),
        F.count_distinct("session_id").alias("n_given_sessions"),
    )


def checkin_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct check-ins per country and local date, zero days filled between a
    country's first and last active dates, with a trailing 7-day mean."""
    loc = located(clean_rows(spark, folder), spark, folder)
    daily = loc.groupBy("country_code", F.to_date("local_time").alias("local_date")).agg(F.count_distinct("checkin_id").alias("n_checkins"))
    daily = write_table(daily, "daily_activity")  # read twice below
    span = daily.groupBy("country_code").agg(F.min("local_date").alias("d0"), F.max("local_date").alias("d1"))
    days = span.select("country_code", F.explode(F.sequence("d0", "d1")).alias("local_date"))
    full = days.join(daily, on=["country_code", "local_date"], how="left").withColumn("n_checkins", F.coalesce("n_checkins", F.lit(0)).cast("long"))
    w = Window.partitionBy("country_code").orderBy("local_date").rowsBetween(-6, 0)
    return full.withColumn("mean_7d", F.sum("n_checkins").over(w) / F.lit(7.0))


def checkin_sample_by_country(spark: SparkSession, folder: str, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of the distinct valid rows, each kept independently, with
    its nearest country.

    The draw is a hash of the row and the seed, so a retried task keeps the same
    rows and the sample is reproducible.
    """
    rows = clean_rows(spark, folder)
    draw = F.pmod(F.xxhash64(*[F.col(c) for c in ck.CLEAN_COLUMNS], F.lit(seed)), F.lit(1_000_000))
    picked = rows.filter(draw < F.lit(int(round(fraction * 1_000_000))))
    loc = located(picked, spark, folder)
    return loc.select("checkin_id", "user_id", "session_id", "utc_time", "lat", "lon", "country_code")


def approx_distinct_users_per_country(spark: SparkSession, folder: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct users per country of the nearest city, from mergeable
    HyperLogLog sketches (exact for small counts)."""
    loc = located(valid_rows(spark, folder), spark, folder)
    return loc.groupBy("country_code").agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("n_users_est"))


def approx_session_distance_quantiles(spark: SparkSession, folder: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentiles of session anchor distance per
    country of the anchor's nearest city; every value is an actual session distance."""
    geo = ss.session_geometry(valid_rows(spark, folder), path=False)
    st = geo.groupBy("session_id").agg(
        F.sum("km_from_anchor").alias("distance_km"), F.first("anchor_lat").alias("lat"), F.first("anchor_lon").alias("lon")
    )
    st = located(st, spark, folder)
    q = F.percentile_approx("distance_km", [0.5, 0.9, 0.99], accuracy)
    out = st.groupBy("country_code").agg(F.count(F.lit(1)).alias("n_sessions"), q.alias("_q"))
    return out.select("country_code", "n_sessions", F.col("_q")[0].alias("p50_km"), F.col("_q")[1].alias("p90_km"), F.col("_q")[2].alias("p99_km"))
