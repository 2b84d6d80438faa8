"""Runs and running totals over made-up series equal a plain walk through the rows."""

import datetime as dt
import random
from itertools import groupby

from pyspark.sql import functions as F

from loggerlake.operators.sequence import running_total, runs


def test_runs_go_on_over_midnight(spark):
    """Runs within a day, over one and several midnights, and equal runs of one day with another between them."""
    rng = random.Random(5)
    t0 = dt.datetime(2021, 5, 1)
    rows = []
    for name, step in (("a", 3), ("b", 13), ("c", 30)):
        value = 0
        for n in range(120):
            value = value if rng.random() < 0.6 else rng.randrange(2)
            rows.append((name, t0 + dt.timedelta(hours=n * step), value))
    df = spark.createDataFrame(rows, "name string, ts timestamp, value int").repartition(5)
    measures = {"value": (F.first("value"), F.first("value")), "length": (F.count(F.lit(1)), F.sum("length"))}
    got = runs(df, ["name"], lambda before, row: before["value"] != row["value"], measures)
    want = []
    for (name, value), run in groupby(rows, key=lambda r: (r[0], r[2])):
        run = list(run)
        want.append((name, run[0][1], run[-1][1], value, len(run)))
    assert sorted(tuple(r) for r in got.collect()) == sorted(want)


def test_running_total_spans_tasks(spark):
    """One group that holds nearly all rows is added up over many tasks."""
    df = spark.range(1, 2001).select(F.when(F.col("id") > 5, "hot").otherwise("cold").alias("name"), "id")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesce)
    spark.conf.set(coalesce, "false")
    try:
        got = running_total(df, ["name"], [F.col("id").desc()], F.col("id"), "total").collect()
    finally:
        spark.conf.set(coalesce, before)
    assert len(got) == 2000
    for name, i, total in got:
        top = 2000 if name == "hot" else 5
        assert total == sum(range(i, top + 1))
