"""Hydrological and quality jobs against their result SQL."""

import pytest

from loggerlake.plans import analytics_jobs as J
from tests.support import assert_same

CASES = [
    (J.daily_precipitation, J.DAILY_PRECIPITATION_SQL),
    (J.monthly_precipitation, J.MONTHLY_PRECIPITATION_SQL),
    (J.hourly_means, J.HOURLY_MEANS_SQL),
    (J.rolling_precipitation_max, J.ROLLING_PRECIPITATION_MAX_SQL),
    (J.rain_events, J.RAIN_EVENTS_SQL),
    (J.interflow_events, J.INTERFLOW_EVENTS_SQL),
    (J.rain_before_interflow, J.RAIN_BEFORE_INTERFLOW_SQL),
    (J.wettest_days_top_k, J.WETTEST_DAYS_TOP_K_SQL),
    (J.flow_duration_curve, J.FLOW_DURATION_CURVE_SQL),
    (J.frost_days, J.FROST_DAYS_SQL),
    (J.climatology, J.CLIMATOLOGY_SQL),
    (J.daily_anomaly, J.DAILY_ANOMALY_SQL),
    (J.clogging_suspects, J.CLOGGING_SUSPECTS_SQL),
    (J.gauge_pair_correlation, J.GAUGE_PAIR_CORRELATION_SQL),
    (J.series_profile, J.SERIES_PROFILE_SQL),
    (J.series_envelope, J.SERIES_ENVELOPE_SQL),
    (J.completeness_by_month, J.COMPLETENESS_BY_MONTH_SQL),
    (J.find_gaps, J.FIND_GAPS_SQL),
    (J.find_extremes, J.FIND_EXTREMES_SQL),
    (J.discard_season, J.DISCARD_SEASON_SQL),
    (J.regular_grid, J.REGULAR_GRID_SQL),
    (J.mask_ranges, J.MASK_RANGES_SQL),
    (J.flag_ranges, J.FLAG_RANGES_SQL),
    (J.value_frequencies, J.VALUE_FREQUENCIES_SQL),
    (J.warning_summary, J.WARNING_SUMMARY_SQL),
    (J.attach_batch_warnings, J.ATTACH_BATCH_WARNINGS_SQL),
    (J.late_batches, J.LATE_BATCHES_SQL),
    (J.replayed_rows, J.REPLAYED_ROWS_SQL),
    (J.stuck_sensor_runs, J.STUCK_SENSOR_RUNS_SQL),
    (J.spike_detection, J.SPIKE_DETECTION_SQL),
    (J.sampling_interval, J.SAMPLING_INTERVAL_SQL),
    (J.clock_errors, J.CLOCK_ERRORS_SQL),
    (J.station_health, J.STATION_HEALTH_SQL),
    (J.wide_export, J.WIDE_EXPORT_SQL),
    (J.publish_clean_series, J.PUBLISH_CLEAN_SERIES_SQL),
    (J.store_clean_series, J.PUBLISH_CLEAN_SERIES_SQL),
    (J.double_mass_curve, J.DOUBLE_MASS_CURVE_SQL),
]
IDS = [c[0].__name__ for c in CASES]


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql(spark, root, job, sql):
    assert_same(job(spark, root), sql, root)


@pytest.mark.parametrize("job,sql", CASES, ids=IDS)
def test_job_matches_sql_on_odd_rows(spark, odd_root, job, sql):
    assert_same(job(spark, odd_root), sql, odd_root)
