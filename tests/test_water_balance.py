"""Rain over an area and flow over a weir."""

import datetime as dt

import pytest

from loggerlake.operators import water_balance as W
from loggerlake.plans import water_balance_jobs as J
from tests.support import assert_same

CASES = [(J.areal_precipitation, J.AREAL_PRECIPITATION_SQL), (J.spring_discharge, J.SPRING_DISCHARGE_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["small_root", "odd_root"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert assert_same(job(spark, folder), sql, folder) > 0


def test_every_grid_point_takes_the_nearest_reporting_gauge(spark):
    # Made-up gauges 0.04 degrees apart: five grid points, the middle one is a tie.
    gauges = spark.createDataFrame(
        [("N", "a", 48.0, 8.0), ("N", "b", 48.0, 8.04)], "network string, station string, lat double, lon double"
    )
    first, second = dt.datetime(2021, 6, 1, 12), dt.datetime(2021, 6, 2, 12)
    readings = spark.createDataFrame(
        [("a", first, 5.0), ("a", first, 5.0), ("b", first, 0.0), ("b", second, 3.0), ("a", second, None), ("x", second, 9.0)],
        "station string, ts timestamp, value double",
    )
    got = W.areal_precipitation(readings, gauges).orderBy("day").collect()
    assert [(r["gauges"], round(r["area_mm"], 9)) for r in got] == [(2, 6.0), (1, 3.0)]


def test_mean_flow_is_not_the_flow_of_the_mean_level(spark):
    day = dt.datetime(2021, 6, 1)
    levels = spark.createDataFrame([("s", day, 0.0), ("s", day, 1.0), ("s", day, None)], "station string, ts timestamp, value double")
    row = W.weir_discharge(levels).first()
    assert (row["readings"], row["min_flow"], row["mean_flow"], row["max_flow"]) == (2, 0.0, 700.0, 1400.0)
