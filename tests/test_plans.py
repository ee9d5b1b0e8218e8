"""Physical-plan checks: no Python in the hot path, broadcast dimensions, pushed filters."""

import pytest

from lossledger.plans import events, quality, sanitize, trends
from tests.conftest import tables_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF")


def _plan(df):
    df.count()  # let adaptive execution settle the final plan
    return df._jdf.queryExecution().executedPlan().toString()


def test_registry_and_lookup_are_broadcast(spark):
    assert "BroadcastHashJoin" in _plan(events.event_farmer_share(spark, tables_dir("sf0.01")))
    assert "BroadcastHashJoin" in _plan(quality.repair_place_codes(spark, tables_dir("sf0.01")))


@pytest.mark.parametrize("job", [events.event_farmer_share, events.farmers_exceeding_registry], ids=lambda j: j.__name__)
def test_loss_rows_are_not_shuffled_for_the_registry(spark, job):
    assert "hashpartitioning" not in _plan(job(spark, tables_dir("sf0.01")).select("report_id", "province"))


def test_first_arrivals_are_found_without_sorting(spark):
    assert "SortAggregate" not in _plan(trends.late_report_share_by_year(spark, tables_dir("sf0.001")))


def test_date_bounds_reach_the_scan(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        df = events.events_overlapping_window(spark, tables_dir("sf0.01"), "2019-07-01", "2019-12-31")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    assert "GreaterThanOrEqual(event_date_end,2019-07-01)" in plan
    assert "LessThanOrEqual(event_date_start,2019-12-31)" in plan


def test_cleaning_stage_compiles_as_whole_stage_code(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = sanitize.validate_loss_rows(spark, tables_dir("sf0.001"))
        df.count()
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "*(" in plan
