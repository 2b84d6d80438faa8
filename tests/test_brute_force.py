"""Jobs without result SQL, checked against brute-force versions and their error bounds."""

import math

import numpy as np
import pandas as pd

from loggerlake.plans import analytics_jobs as A
from loggerlake.sources import tables as T


def _median(a):
    return float(np.median(a))


def test_iterative_despike_equals_brute_force(spark, root):
    got = A.iterative_despike(spark, root).toPandas()
    arch = T.archive(spark, root).where("value is not null").select("source", "station", "parameter", "ts", "value").toPandas()
    rows = []
    for k, g in arch.groupby(["source", "station", "parameter"]):
        g = g.sort_values("ts")
        ts, v = list(g.ts), list(g.value)
        rnd = 0
        while True:
            rnd += 1
            out = []
            for i in range(len(v)):
                w = v[max(0, i - 3) : i + 4]
                m = _median(w)
                mad = 1.4826 * _median([abs(x - m) for x in w])
                if mad > 0 and abs(v[i] - m) > 3 * mad:
                    out.append(i)
            if not out:
                break
            rows += [(*k, ts[i], v[i], rnd) for i in out]
            drop = set(out)
            ts = [t for i, t in enumerate(ts) if i not in drop]
            v = [x for i, x in enumerate(v) if i not in drop]
    want = pd.DataFrame(rows, columns=["source", "station", "parameter", "ts", "value", "round"])
    assert len(want) > 0
    assert sorted(map(tuple, got.astype(str).values.tolist())) == sorted(map(tuple, want.astype(str).values.tolist()))


def test_series_quantiles_within_one_percent_of_rank(spark, odd_root):
    got = A.series_quantiles_approx(spark, odd_root).toPandas()
    arch = T.archive(spark, odd_root).where("value is not null").toPandas()
    arch["month"] = arch.ts.dt.to_period("M").dt.start_time.dt.date
    checked = 0
    for _, r in got.iterrows():
        vals = np.sort(
            arch[(arch.source == r.source) & (arch.station == r.station) & (arch.parameter == r.parameter) & (arch.month == r.month)].value.values
        )
        n = len(vals)
        assert n == r.n
        for q, col in ((0.05, "q05"), (0.5, "q50"), (0.95, "q95")):
            exact = max(1, math.ceil(q * n))
            lo = np.searchsorted(vals, r[col], "left") + 1
            hi = np.searchsorted(vals, r[col], "right")
            tol = 0.01 * n
            assert lo - tol <= exact <= hi + tol, (r.source, r.station, r.parameter, r.month, col)
            checked += 1
    assert checked > 0


def test_distinct_times_within_five_percent(spark, odd_root):
    got = A.distinct_times_approx(spark, odd_root).toPandas()
    obs = T.observations(spark, odd_root).toPandas()
    exact = obs.groupby(["source", "station", "parameter", "batch_seq"]).agg(rows=("file", "size"), d=("ts", "nunique")).reset_index()
    m = got.merge(exact, on=["source", "station", "parameter", "batch_seq"])
    assert len(m) == len(exact) == len(got)
    assert (m.rows_x == m.rows_y).all()
    assert (abs(m.distinct_ts - m.d) <= 0.05 * m.d).all()
