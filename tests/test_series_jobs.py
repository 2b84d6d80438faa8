"""Jobs over whole series against result SQL, plain loops and values known in advance. All readings here are made up."""

import bisect
import datetime as dt
import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from loggerlake.operators import change_points, clock_shifts, quality, rain_extremes, value_ranges
from loggerlake.operators.time_joins import as_of_join
from loggerlake.operators.water_balance import flow_components
from loggerlake.plans import series_jobs as J
from tests.support import assert_same

CASES = [
    (J.tip_temperatures, J.TIP_TEMPERATURES_SQL),
    (J.chart_points, J.CHART_POINTS_SQL),
    (J.spring_flow_components, J.SPRING_FLOW_COMPONENTS_SQL),
]
T0 = dt.datetime(2021, 1, 1)
KEY = "source string, station string, parameter string"


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


@pytest.mark.parametrize("tolerance", [0, 1800, 200_000])
def test_as_of_join_equals_a_search_across_bucket_borders(spark, tolerance):
    rng = random.Random(tolerance)
    minute = lambda m: T0 + dt.timedelta(minutes=m)
    left = [(rng.choice("ab"), minute(rng.randrange(-3000, 9000)), n) for n in range(300)]
    left += [("a", minute(1440 * d), 1000 + d) for d in range(4)] + [("a", None, 2000), ("c", minute(0), 2001)]
    right = [(rng.choice("ab"), minute(rng.randrange(-3000, 9000) // 7 * 7), n % 5, n) for n in range(400)]
    right += [("a", minute(1440 * d - 1), 9, 5000 + d) for d in range(4)] + [("a", None, 1, 1)]
    found = as_of_join(
        spark.createDataFrame(left, "k string, ts timestamp, n int"),
        spark.createDataFrame(right, "k string, ts timestamp, seq int, v int"),
        ["k"], tolerance, order=["seq"],
    ).collect()
    ordered = {k: sorted((ts, seq, v) for key, ts, seq, v in right if key == k and ts) for k in "abc"}
    want = {}
    for k, ts, n in left:
        at = bisect.bisect_right(ordered[k], (ts, math.inf, 0)) if ts else 0
        row = ordered[k][at - 1] if at else None
        want[n] = row[:2] if row and (ts - row[0]).total_seconds() <= tolerance else None
    assert {r["n"]: r["match"] and (r["match"]["ts"], r["match"]["seq"]) for r in found} == want


def test_shifted_downloads_are_put_right(spark):
    """Six overlapping downloads whose clocks are off by known hours."""
    rng = random.Random(6)
    rain = {h: round(rng.random() * 5, 1) if rng.random() < 0.2 else 0.0 for h in range(2000)}
    off = [0, 1, -2, 0, 3, 0]
    rows = [
        ("G", n, T0 + dt.timedelta(hours=h + off[n]), rain[h]) for n in range(6) for h in range(300 * n, min(300 * n + 600, 2000))
    ]
    got = clock_shifts.merge_shifted_downloads(spark.createDataFrame(rows, "station string, download int, ts timestamp, value double").repartition(3)).collect()
    assert {r["download"]: r["moved_h"] for r in got} == dict(enumerate(off))
    assert {r["ts"]: r["value"] for r in got} == {T0 + dt.timedelta(hours=h): rain[h] for h in range(2000)}


def test_ties_between_shifts(spark):
    """Two hours of equal rain fit a shift to either side; no shared rain means no shift."""
    rows = [("G", 1, T0, 1.0), ("G", 1, T0 + dt.timedelta(hours=2), 1.0), ("G", 2, T0 + dt.timedelta(hours=1), 1.0), ("H", 1, T0, 0.0), ("H", 2, T0, 2.0)]
    votes = clock_shifts.shift_votes(spark.createDataFrame(rows, "station string, download int, ts timestamp, value double"))
    found = {(r["station"], r["download"]): r["moved_h"] for r in clock_shifts.clock_corrections(votes).collect()}
    assert found == {("G", 1): 0, ("G", 2): 1, ("H", 1): 0, ("H", 2): 0}


def test_ranges_stay_within_the_rank_error_when_trips_are_added(spark, scratch_dir):
    rng = np.random.default_rng(1)
    values = np.round(rng.gamma(2, 3, 120_000), 4)
    rows = spark.createDataFrame([("s", float(v), k) for k, v in enumerate(values)], "station string, value double, k int").select(
        F.lit("level").alias("source"), "station", F.lit("p").alias("parameter"), F.lit(T0).alias("ts"), "value", "k"
    )
    first = J.learn_value_ranges_to(spark, rows.where("k < 70000"), f"{scratch_dir}/1")
    both = J.learn_value_ranges_to(spark, rows.where("k >= 70000"), f"{scratch_dir}/2", earlier=f"{scratch_dir}/1")
    for learned, n in ((first, 70_000), (both, 120_000)):
        row = value_ranges.value_ranges(learned).first()
        ordered = np.sort(values[:n])
        assert row["n"] == n and row["season"] == "DJF"
        for value, rank in ((row["lo"], math.ceil(0.005 * n)), (row["hi"], math.ceil(0.995 * n))):
            low, high = np.searchsorted(ordered, value, "left") + 1, np.searchsorted(ordered, value, "right")
            assert low <= high and low - 0.002 * n <= rank <= high + 0.002 * n


def test_small_series_have_exact_ranges_and_counts(spark, small_root):
    rows = {tuple(r[c] for c in ("source", "station", "parameter", "season")): r for r in J.learned_value_ranges(spark, small_root).collect()}
    log = spark.read.parquet(f"{small_root}/observations.parquet").toPandas()
    archive = spark.read.parquet(f"{small_root}/archive.parquet").toPandas()
    key = ["source", "station", "parameter"]
    latest = log.groupby(key)["batch_seq"].transform("max")
    names = {m: s for s, months in value_ranges.SEASONS.items() for m in months}
    history, new = {}, {}
    for table, into in ((archive, history), (log[log["batch_seq"] < latest], history), (log[log["batch_seq"] == latest], new)):
        for r in table.dropna(subset=["ts", "value"]).itertuples():
            into.setdefault((r.source, r.station, r.parameter, names[r.ts.month]), []).append(r.value)
    assert set(rows) == set(history)
    for k, values in history.items():
        ordered, n = sorted(values), len(values)
        lo, hi = ordered[math.ceil(0.005 * n) - 1], ordered[math.ceil(0.995 * n) - 1]
        outside = sum(v < lo or v > hi for v in new.get(k, []))
        assert (rows[k]["n"], rows[k]["lo"], rows[k]["hi"], rows[k]["new_readings"], rows[k]["outside"]) == (n, lo, hi, len(new.get(k, [])), outside)


def test_best_runs_equal_all_divisions():
    rng = random.Random(2)
    for _ in range(60):
        values = np.array([rng.choice([0, 1, 1, 2.5]) + rng.choice([0, 0.1]) for _ in range(rng.randrange(1, 10))])
        divisions = []
        for k in range(len(values)):
            for ends in itertools.combinations(range(1, len(values)), k):
                parts = np.split(values, ends)
                cost = sum(((p - p.mean()) ** 2).sum() for p in parts) + 0.5 * len(parts)
                divisions.append((round(cost, 7), len(parts), [*ends, len(values)]))
        assert change_points.best_runs(values) == min(divisions)[2]


def test_a_step_is_found_and_steady_gauges_give_no_row(spark):
    rows = []
    for week in range(40):
        for gauge, share in (("a", 1.0), ("b", 1.2), ("c", 0.2 if week >= 25 else 0.9), ("d", 1.0)):
            rows += [("N", gauge, dt.datetime(2021, 1, 4) + dt.timedelta(weeks=week, days=d), share * (10 + week % 7) / 2) for d in (0, 6)]
    found = change_points.gauge_breaks(spark.createDataFrame(rows, "network string, station string, ts timestamp, value double")).orderBy("first_week").collect()
    assert [(r["station"], r["weeks"], round(r["mean_ratio"], 6)) for r in found] == [("c", 25, 0.9), ("c", 15, 0.2)]
    assert found[1]["first_week"] == dt.date(2021, 1, 4) + dt.timedelta(weeks=25)


def test_flow_components_equal_a_plain_loop(spark):
    rng = random.Random(9)
    days = [dt.date(2019, 12, 1) + dt.timedelta(days=d) for d in range(900) if rng.random() > 0.02 and not 300 < d < 330]
    rows = [(s, d, rng.expovariate(0.2) + 0.1) for s in "ab" for d in days]
    want, before = {}, {}
    for s, d, q in rows:
        day, p = before.get(s, (None, 0))
        slow = min(q, (0.2 * 0.98 * p + 0.02 * 0.8 * q) / (1 - 0.98 * 0.8)) if day == d - dt.timedelta(days=1) else 0.8 * q
        want[s, d], before[s] = slow, (d, slow)
    got = {(r["station"], r["day"]): r["slow"] for r in flow_components(spark.createDataFrame(rows, "station string, day date, mean_flow double")).collect()}
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_extreme_value_parameters_are_recovered():
    for shape in (-0.3, 0.0, 0.25):
        rank = (np.arange(20_000) + 0.5) / 20_000
        reduced = -np.log(rank)
        values = 10 + 3 * (-np.log(reduced) if shape == 0 else (1 - reduced**shape) / shape)
        assert abs(rain_extremes.extreme_value_shape(rain_extremes.sample_l_moments(values)[2]) - shape) < 0.01
        levels = rain_extremes.extreme_levels(values.tolist(), (1, 10))
        for years, level in zip((1, 10), levels):
            r = -math.log(1 - 1 / (12 * years))
            assert math.isclose(level, 10 + 3 * (-math.log(r) if shape == 0 else (1 - r**shape) / shape), rel_tol=0.01)
    assert rain_extremes.extreme_levels([1.0] * 20, (1, 2)) == rain_extremes.extreme_levels(list(range(11)), (1, 2)) == [None, None]


def test_monthly_maxima_equal_plain_sums(spark):
    rng = random.Random(3)
    rain = {h: rng.choice([0.0, 0.0, 0.2, 3.0]) for h in range(24 * 150) if rng.random() > (0.3 if 24 * 59 <= h < 24 * 90 else 0.04)}
    rain = {h: v for h, v in rain.items() if not 24 * 31 <= h < 24 * 31 + 5}  # February begins with missing hours
    rain[24 * 31 - 1] = 50.0
    rows = [("G", T0 + dt.timedelta(hours=h), v) for h, v in rain.items()]
    got = {r["month"]: r for r in rain_extremes.monthly_maxima(spark.createDataFrame(rows, "station string, ts timestamp, value double")).collect()}
    want = {}
    for h in range(24 * 150):
        month = (T0 + dt.timedelta(hours=h)).date().replace(day=1)
        for span in (1, 6, 24):
            total = sum(rain.get(k, 0) for k in range(h - span + 1, h + 1))
            want[month, span] = max(want.get((month, span), 0), total)
    months = {m for m, _ in want} - {dt.date(2021, 3, 1)}
    assert set(got) == months
    assert all(math.isclose(got[m][f"h{s}"], want[m, s]) for m in months for s in (1, 6, 24))


def test_gapless_series_are_complete_in_every_month(spark):
    starts = {"daily": (dt.datetime(2021, 1, 30), 86_400, 4), "odd": (dt.datetime(2020, 12, 31, 23, 59, 59), 1000, 9000), "one": (dt.datetime(2021, 3, 1), 60, 1)}
    rows = [("level", s, "p", t + dt.timedelta(seconds=step * k), 1.0) for s, (t, step, n) in starts.items() for k in range(n)]
    archive = spark.createDataFrame([*rows, ("level", "zero", "p", T0, 1.0)], f"{KEY}, ts timestamp, value double")
    catalog = spark.createDataFrame([("level", s, "p", step) for s, (_, step, _) in starts.items()] + [("level", "zero", "p", 0)], f"{KEY}, interval_s bigint")
    found = quality.completeness_by_month(archive, catalog).collect()
    assert all(r["completeness"] == 1 and r["expected"] == r["present"] for r in found)
    want = {}
    for _, s, _, ts, _ in rows:
        want[s, ts.date().replace(day=1)] = want.get((s, ts.date().replace(day=1)), 0) + 1
    assert {(r["station"], r["month"]): r["expected"] for r in found} == want
