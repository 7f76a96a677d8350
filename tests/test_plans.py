"""Plan shape: no Cartesian products, no Python evaluation, filters and column
selections reach the Parquet scan."""

import pytest

from trailmix.plans import checkin_jobs as cj
from trailmix.plans import post_jobs as pj


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_nearest_city_has_no_cartesian_product(spark, data_dir):
    plan = _plan(cj.checkin_profile(spark, f"{data_dir}/sf0.001"))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BroadcastHashJoin" in plan


@pytest.mark.parametrize("job", [cj.cross_border_sessions, cj.city_transitions, cj.session_summary, cj.checkin_daily_activity])
def test_nearest_cities_are_looked_up_once(spark, data_dir, job):
    assert _plan(job(spark, f"{data_dir}/sf0.001")).count("cities.parquet") <= 1


def test_repeated_ids_are_compared_without_copies_of_the_rows(spark, data_dir):
    assert "Expand" not in _plan(cj.checkin_duplicates_report(spark, f"{data_dir}/sf0.001"))


def test_no_python_evaluation(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    for df in [cj.top_sessions(spark, folder), pj.sentiment_report(spark, folder), cj.sessions_by_time_gap(spark, folder)]:
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, data_dir):
    plan = _plan(cj.session_lengths(spark, f"{data_dir}/sf0.001"))
    assert "category" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(tz_offset_min)" in plan


def test_session_windows_are_partitioned(spark, data_dir):
    plan = _plan(cj.checkin_step_distances(spark, f"{data_dir}/sf0.001"))
    for line in plan.split("\n"):
        if "Window [" in line:
            assert "_chunk" in line or "session_id" in line
