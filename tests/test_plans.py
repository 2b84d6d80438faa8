"""Plan shape: one shuffle for the merge, no Python evaluation in batch jobs, partitioning-independent results."""

import pytest
from pyspark.sql import functions as F

from loggerlake.operators.merge import resolve_duplicates
from loggerlake.operators.quality import replayed_rows
from loggerlake.plans import analytics_jobs as A
from loggerlake.plans import archive_jobs as R
from loggerlake.plans import ingest_jobs as I
from loggerlake.plans import series_jobs as SE
from loggerlake.plans import station_jobs as ST
from loggerlake.schema import OBSERVATION_SCHEMA
from loggerlake.sources import tables as T


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_merge_has_one_exchange(spark, root):
    plan = _plan(R.merge_observations(spark, root))
    assert plan.count("Exchange hashpartitioning") == 1


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def converted_exports(spark, root):
    return I.converted_exports(I.Inputs(spark, root))


def merged_exports(spark, root):
    inp = I.Inputs(spark, root)
    return I.merge_with_archive(inp, I.all_source_rows(inp))


BATCH_JOBS = [
    R.merge_observations, R.archive_changes, R.upsert_archive_partitions, R.count_duplicates, R.latest_reading,
    A.hourly_means, A.rolling_precipitation_max, A.rain_events, A.find_gaps, A.regular_grid, A.mask_ranges,
    A.flag_ranges, A.stuck_sensor_runs, A.spike_detection, A.series_quantiles_approx, A.distinct_times_approx,
    A.publish_clean_series, A.double_mass_curve, merged_exports, I.ingest_report, I.value_token_audit,
    converted_exports, ST.overlapping_field_notes, ST.resolve_station_alias,
]


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_batch_jobs_stay_in_the_jvm(spark, small_root, job):
    plan = _plan(job(spark, small_root))
    assert not any(node in plan for node in PYTHON_NODES)


def test_merge_ignores_input_partitioning(spark, small_root):
    arch = T.archive_as_arrivals(T.archive(spark, small_root))
    obs = T.observations_as_arrivals(T.observations(spark, small_root))
    a = resolve_duplicates(arch.unionByName(obs)).collect()
    shuffled = arch.unionByName(obs).repartition(7, F.rand(3)).sortWithinPartitions(F.rand(5))
    b = resolve_duplicates(shuffled).collect()
    assert sorted(a) == sorted(b)


def test_gaps_ignore_input_partitioning(spark, small_root):
    arch = T.archive(spark, small_root)
    cat = T.catalog(spark, small_root)
    from loggerlake.operators.quality import find_gaps

    a = find_gaps(arch, cat).collect()
    b = find_gaps(arch.repartition(5, F.rand(1)), cat).collect()
    assert sorted(a) == sorted(b)


def test_change_capture_has_one_exchange(spark, root):
    plan = _plan(R.archive_changes(spark, root))
    assert plan.count("Exchange hashpartitioning") == 1


def test_replayed_rows_are_found_without_grouping_the_whole_log(spark):
    # Made-up log rows: one thrice with nulls, one twice with both zeros, and two that differ in their value only.
    rows = [("a", None, "x")] * 3 + [("b", 0.0, None), ("b", -0.0, None), ("c", 1.0, None), ("c", 2.0, None)]
    log = spark.createDataFrame([("level", "S", "p", None, v, w, 20210101, f, 1) for f, v, w in rows], OBSERVATION_SCHEMA)
    found = replayed_rows(log)
    assert sorted(tuple(r) for r in found.collect()) == [("a", 1, "p", 20210101, 3), ("b", 1, "p", 20210101, 2)]
    assert "LeftSemi" in _plan(found)


def test_merge_sorts_no_rows_before_its_shuffle(spark, root):
    for job in (R.merge_observations, R.archive_as_of_batch):
        before_shuffle = _plan(job(spark, root)).split("Exchange hashpartitioning(source", 1)[1]
        assert "Sort" not in before_shuffle.split("Subquery", 1)[0]


def test_chart_points_shuffle_readings_once(spark, root):
    plan = _plan(SE.chart_points(spark, root))
    assert plan.count("Exchange hashpartitioning") == 2  # the readings, then their hours
