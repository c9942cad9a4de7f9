"""Physical-plan properties that keep the jobs fast at scale."""

import re

import pytest

from tests.helpers import data_dir
from urbanheat.plans import jobs
from urbanheat.plans.study import Study

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

# Jobs that only build a plan (no writes or streams while planning).
LAZY_JOBS = [
    "monthly_day_lst",
    "seasonal_summary",
    "uhi_index",
    "top_hotspots",
    "temp_ndvi_regression",
    "extreme_months",
    "heat_calendar",
    "endpoint_change",
    "pixel_centres",
    "reproject_nearest",
    "source_pixels",
    "urban_coverage",
    "preview_pixels",
    "tile_summary",
    "distinct_cells_approx",
    "ingest_quality_report",
    "day_temp_percentiles_approx",
    "zone_persistence",
]


def _plan(spark, name):
    df = getattr(jobs, name)(spark, data_dir("sf0.001"))
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, name):
    plan = _plan(spark, name)
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["top_hotspots", "preview_pixels"])
def test_top_k_is_limited_before_the_shuffle(spark, name):
    assert "WindowGroupLimit" in _plan(spark, name)


def test_day_band_filter_reaches_the_scan(spark):
    scans = [line for line in _plan(spark, "day_temp_percentiles_approx").split("\n") if "PushedFilters" in line]
    assert any("EqualTo(dataset,LST_Day_1km)" in line.split("PushedFilters")[1] for line in scans)


@pytest.mark.parametrize("name", ["source_pixels", "reproject_nearest", "urban_coverage"])
def test_cells_are_joined_by_shuffle_not_broadcast(spark, name):
    # Even on the smallest data, where a broadcast would look cheap, the cell
    # side is shuffled: its size grows with the data.
    assert "SortMergeJoin" in _plan(spark, name)


def test_latest_delivery_combines_before_the_shuffle(spark):
    # The partial aggregate sits below the exchange, so copies of one composite
    # collapse in each task before anything is shuffled.
    current = Study(spark, data_dir("sf0.001")).lst_current
    plan = current._jdf.queryExecution().executedPlan().toString()
    below_exchange = plan.split("Exchange hashpartitioning(aid")[-1]
    assert "partial_max" in below_exchange and "partial_min" in below_exchange


@pytest.mark.parametrize("name", ["source_pixels", "reproject_nearest", "urban_coverage"])
def test_raster_rows_are_shuffled_whole(spark, name):
    # Wanted cells are found from the rows they span, so no list of them is shuffled.
    plan = _plan(spark, name)
    assert re.search(r"hashpartitioning\(raster_id#\d+, row#\d+, \d+\)", plan)
    assert not re.search(r"hashpartitioning\([^)]*\bt?col#", plan)
