"""The models of clogged gauges and of the water's response to rain, on known and on held-out cases."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from loggerlake.operators import clogging, rain_response
from loggerlake.operators import hydro as H
from loggerlake.plans import model_jobs as ML

RAIN = "network string, station string, ts timestamp, value double"
START = dt.datetime(2021, 5, 1, tzinfo=dt.timezone.utc)


def average_precision(labels, scores) -> float:
    hits = np.asarray(labels)[np.argsort(-np.asarray(scores), kind="stable")]
    return float((np.cumsum(hits) / np.arange(1, len(hits) + 1))[hits == 1].mean())


def test_clogging_is_recognised_at_unseen_gauges(spark, root):
    scored = ML.clog_classifier(spark, root).toPandas()
    assert len(scored) == H.daily_precipitation(ML.model_readings(spark, root)).count()
    assert not scored.duplicated(["station", "day"]).any()
    assert scored.score.between(0, 1).all()
    study = scored[scored.groupby("station").day.transform("size") > 600]
    lacking = average_precision(study.clogged, study.network_total - study.total)
    assert average_precision(study.clogged, study.score) > max(0.8, 1.5 * lacking)


def test_event_peaks_follow_rain_on_held_out_events(spark, root):
    events = ML.level_response_model(spark, root).toPandas()
    assert len(events) == H.interflow_events(ML.model_readings(spark, root)).count()
    judged = events[events.held_out & events.predicted_peak.notna()]
    assert len(judged) > 50
    usual = judged.station.map(events[~events.held_out].groupby("station").peak.mean())
    left = ((judged.peak - judged.predicted_peak) ** 2).sum() / ((judged.peak - usual) ** 2).sum()
    assert left < 0.2


@pytest.mark.parametrize("job", [ML.clog_classifier, ML.level_response_model])
def test_models_take_tables_with_nulls_and_repeats(spark, odd_root, job):
    assert job(spark, odd_root).count() > 0


def test_gauge_day_features_equal_plain_sums(spark):
    rng = np.random.default_rng(5)
    # Made-up hourly rain of three gauges over twelve days, of which one misses half the rain; some hours are missing.
    rows = [
        ("n", g, START + dt.timedelta(hours=h), float(max(0, round(rng.normal(0, 2), 1))) * (0.5 if g == "c" else 1))
        for g in "abc"
        for h in range(288)
        if rng.uniform() > 0.05
    ]
    odd = [("n", "a", None, 1.0), ("n", "a", START, None), (None, "a", START, 9.0), ("n", "a", START, float("nan")), ("n", "a", START, -5.0)]
    got = clogging.gauge_day_features(spark.createDataFrame(rows + odd, RAIN)).toPandas().set_index(["station", "day"]).sort_index()
    t = pd.DataFrame(rows, columns=["network", "station", "ts", "own"])
    t["others"] = t.groupby("ts").own.transform("median")
    t["day"] = t.ts.dt.date
    assert len(got) == t.groupby(["station", "day"]).ngroups
    for (station, day), row in got.iterrows():
        for k in clogging.DAYS_AROUND:
            near = t[(t.station == station) & ((t.day - day).map(lambda d: abs(d.days)) <= k)]
            own, others = near.own.sum() + 0.5, near.others.sum() + 0.5
            want = [
                np.log(own / others),
                (near.others - near.own).clip(lower=0).sum() / others,
                near.own[near.others == 0].sum() / own,
                np.log((near.own.max() + 0.2) / (near.others.max() + 0.2)),
                np.log(others),
            ]
            names = [f for f in clogging.FEATURES if f.endswith(f"_{k}d")]
            assert np.allclose(row[names].to_numpy(dtype=float), want)


def test_clog_model_held_out_accuracy(spark):
    rng = np.random.default_rng(2)
    # Made-up gauge-days: clogged days record nothing while the network is wet.
    rows = []
    for k in range(600):
        clogged = k % 5 == 0
        wet = rng.uniform(5, 30) if clogged or rng.uniform() < 0.5 else rng.uniform(0, 2)
        total = 0.0 if clogged else max(wet + rng.normal(0, 1), 0.0)
        rows.append((k, total, wet, 1.0 if (total == 0 and wet >= 5) else 0.0, 1.0 if clogged else 0.0))
    data = spark.createDataFrame(rows, "k long, total double, network_median double, dry_while_wet double, label double")
    held = data.withColumn("held_out", F.col("k") % 4 == 0)
    scored = clogging.fit_clog_model(held, ["total", "network_median", "dry_while_wet"]).toPandas()
    assert scored.score.notna().all()
    test = scored[scored.held_out]
    assert len(test) == 150
    assert ((test.score > 0.5) == (test.label == 1.0)).mean() > 0.95
    unlabelled = clogging.fit_clog_model(data.where("label = 0"), ["total"])
    assert unlabelled.count() == unlabelled.where("score IS NULL").count() == 480


def test_rain_by_lag_equals_plain_sums(spark):
    rng = np.random.default_rng(6)
    # Made-up rain of two networks with hours missing.
    rows = [
        (n, f"{n}{g}", START + dt.timedelta(hours=h), float(rng.integers(0, 9)))
        for n in "xy"
        for h in range(220)
        if rng.uniform() > 0.1
        for g in range(3)
    ]
    t = pd.DataFrame(rows, columns=["network", "station", "ts", "mm"]).groupby(["network", "ts"], as_index=False).mm.median()
    got = rain_response.rain_by_lag(spark.createDataFrame(rows, RAIN)).withColumn("h", F.unix_seconds("hour") / 3600).collect()
    assert len(got) == len(t)
    t["h"] = t.ts.map(lambda x: int(x.timestamp()) // 3600)
    for r in got:
        ago = r["h"] - t.h[t.network == r["network"]]
        mm = t.mm[t.network == r["network"]]
        want = [mm[(ago >= a) & (ago < b)].sum() for a, b in zip(rain_response.LAG_EDGES, rain_response.LAG_EDGES[1:])]
        assert r["lags"] == want


def test_a_known_response_is_recovered(spark):
    rng = np.random.default_rng(7)
    hours = 4000
    # Made-up rain, and water that stands 7 mm high for every mm that fell three hours before.
    mm = np.where(rng.uniform(size=hours) < 0.1, rng.integers(1, 20, hours), 0).astype(float)
    at = [START + dt.timedelta(hours=h) for h in range(hours)]
    rain = spark.createDataFrame([("n", "g", t, float(v)) for t, v in zip(at, mm)], RAIN)
    wet = [("level", "water_height", "w", at[h], 7 * float(mm[h - 3])) for h in range(3, hours) if mm[h - 3] > 0]
    few = [("level", "water_height", "few", at[h], 5.0) for h in (10, 50)]
    levels = spark.createDataFrame(wet + few, "source string, parameter string, station string, ts timestamp, value double")
    events = H.interflow_events(levels).withColumn("network", F.lit("n"))
    got = rain_response.event_peaks(events, levels, rain).toPandas()
    assert len(got) == events.count()
    learned = got[got.station == "w"]
    assert (learned.delay_h == 3).all() and 0.2 < learned.held_out.mean() < 0.3
    assert (learned.peak - learned.predicted_peak).abs().max() < 1
    assert got[got.station == "few"][["predicted_peak", "delay_h"]].isna().all(axis=None)
    assert rain_response.event_peaks(events.limit(0), levels, rain).count() == 0
    assert rain_response.event_peaks(events, levels, rain.limit(0)).where("predicted_peak IS NOT NULL").count() == 0
