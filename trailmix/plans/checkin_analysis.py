"""The whole check-in analysis in one run: from the raw tables to every report
and the exported longest sessions.

Shared intermediate results (typed valid rows, located rows, per-session
statistics) are written once as tables under the work folder and read back, so
each report starts from a short plan and a lost executor never forces the
whole chain to be recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailmix.operators import checkins as ck
from trailmix.operators import sessions as ss
from trailmix.operators.cities import rejected_cities, valid_cities
from trailmix.operators.nearest import nearest_city
from trailmix.plans.checkin_jobs import MIN_REPORT_CHECKINS, MIN_SESSION_KM, TOP_SESSIONS, export_sessions
from trailmix.session import work_path
from trailmix.sources.tables import read_table


def checkin_analysis_entry(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run ingest, nearest city, profiles, histogram, distance reports, top
    sessions and the TSV export; returns ``output, n_rows, path`` for each
    written output."""
    out = (out_dir or work_path(spark, "analysis")).rstrip("/")
    written: list[tuple[str, int, str]] = []

    def save(name: str, df: DataFrame) -> DataFrame:
        path = f"{out}/{name}"
        df.write.mode("overwrite").parquet(path)
        back = spark.read.parquet(path)
        written.append((name, back.count(), path))
        return back

    raw = read_table(spark, folder, "checkins")
    cities_raw = read_table(spark, folder, "cities")
    save("checkins_quarantine", ck.rejected_checkins(raw))
    valid = save("checkins_valid", ck.valid_checkins(raw))
    save("checkins_clean", valid.dropDuplicates(ck.CLEAN_COLUMNS))
    save("cities_quarantine", rejected_cities(cities_raw))
    cities = save("cities_clean", valid_cities(cities_raw))
    located = save("checkins_located", nearest_city(valid, cities))
    save(
        "checkin_profile",
        located.agg(
            F.count_distinct("user_id").alias("n_users"),
            F.count_distinct("checkin_id").alias("n_checkins"),
            F.count_distinct("session_id").alias("n_sessions"),
            F.count_distinct("country_code").alias("n_countries"),
            F.count_distinct("city_name").alias("n_city_names"),
        ),
    )
    lengths = save("session_lengths", ss.session_lengths(valid))
    save("session_length_histogram", ss.length_histogram(lengths))
    stats = save("session_stats", ss.session_stats(valid, path=True))
    save(
        "session_distance_report",
        stats.filter(F.col("n_checkins") >= MIN_REPORT_CHECKINS).select("session_id", "n_checkins", F.col("anchor_km").alias("distance_km")),
    )
    top = save("top_sessions", ss.top_k(stats, "anchor_km", TOP_SESSIONS, MIN_SESSION_KM, extra=("user_id",)))
    export_path = f"{out}/longest_sessions_tsv"
    export_sessions(valid, top.select("session_id", "session_rank"), export_path)
    written.append(("longest_sessions_tsv", top.agg(F.sum("n_checkins")).first()[0] or 0, export_path))
    return spark.createDataFrame(written, "output string, n_rows long, path string")
