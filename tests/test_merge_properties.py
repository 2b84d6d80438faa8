"""The merge against a brute-force version on random small inputs."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from loggerlake.operators.merge import conflicting_duplicates, resolve_duplicates

SOURCES = ["rain_gauge", "pressure", "soil", "level"]
T0 = dt.datetime(2021, 1, 1)

# Made-up arrivals: a few series and times, values that may be null, repeats and replays.
row = st.tuples(
    st.sampled_from(SOURCES),
    st.sampled_from(["a", "b"]),
    st.integers(0, 3),
    st.one_of(st.none(), st.sampled_from([0.0, 0.2, 1.5, -9999.0])),
    st.one_of(st.none(), st.sampled_from(["x", "y"])),
    st.integers(0, 3),
    st.sampled_from(["f1", "f2"]),
    st.integers(1, 3),
)


def brute_force(rows):
    keep_last = {"rain_gauge": True, "pressure": True, "soil": False, "level": True}
    drop_before = {"level"}
    drop_after = {"rain_gauge", "level"}
    groups = {}
    for src, st_, t, v, w, b, f, r in rows:
        if src in drop_before and b > 0 and v is None:
            continue
        groups.setdefault((src, st_, t), []).append(((b, f, r), v, w))
    out = set()
    for (src, st_, t), items in groups.items():
        order = max if keep_last[src] else min
        arrival = order(i[0] for i in items)
        # Exact repeats share an arrival; any of them is the same row.
        _, v, w = next(i for i in items if i[0] == arrival)
        if src in drop_after and v is None:
            continue
        out.add((src, st_, T0 + dt.timedelta(minutes=t), v, w))
    return out


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=25))
def test_merge_equals_brute_force(spark, rows):
    # Rows sharing an arrival (batch, file, line) are copies of one line, as in the log.
    first = {}
    for r in rows:
        first.setdefault((r[0], r[1], r[2], r[5], r[6], r[7]), r)
    rows = [first[(r[0], r[1], r[2], r[5], r[6], r[7])] for r in rows]
    data = [(s, st_, "p", T0 + dt.timedelta(minutes=t), v, w, b, f, r) for s, st_, t, v, w, b, f, r in rows]
    df = spark.createDataFrame(
        data,
        "source string, station string, parameter string, ts timestamp, value double, warning string, "
        "batch_seq bigint, file string, row_seq bigint",
    )
    got = {
        (r["source"], r["station"], r["ts"], r["value"], r["warning"])
        for r in resolve_duplicates(df).collect()
    }
    assert got == brute_force(rows)


def test_conflicts_are_found_after_one_shuffle(spark):
    # Made-up readings of six times: a conflict with a copy and a null, both zeros, NaN twice, NaN and a number,
    # equal values, and a conflict without a station.
    nan = math.nan
    times = [[(1.0, 0), (2.0, 7), (2.0, 7), (None, 9)], [(0.0, 0), (-0.0, 7)], [(nan, 0), (nan, 7)], [(nan, 7), (1.0, 7)], [(3.0, 0), (3.0, 7)]]
    rows = [("soil", "a", "p", T0 + dt.timedelta(minutes=i), v, b) for i, found in enumerate(times) for v, b in found]
    rows += [("soil", None, "p", T0, 5.0, 7), ("soil", None, "p", T0, 4.0, 8)]
    df = spark.createDataFrame(rows, "source string, station string, parameter string, ts timestamp, value double, batch_seq bigint")
    found = conflicting_duplicates(df)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and plan.count("Sort [") == 1 and "ObjectHashAggregate" not in plan
    got = {(r["station"], (r["ts"] - T0).seconds // 60): str(tuple(r)[4:]) for r in found.collect()}
    assert got == {
        ("a", 0): "(4, 2, 1.0, 2.0, [0, 7, 9])",
        ("a", 2): "(2, 2, nan, nan, [0, 7])",
        ("a", 3): "(2, 2, 1.0, nan, [7])",
        (None, 0): "(2, 2, 4.0, 5.0, [7, 8])",
    }
