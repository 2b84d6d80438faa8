"""Steps in how much rain a gauge catches compared with its neighbours."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: What a further run must save in squared differences.
RUN_COST = 0.5
#: Weeks in which the neighbours have less rain say nothing about a gauge.
WET_WEEK_MM = 5.0
_DIGITS = 9


def weekly_ratios(readings: DataFrame, wet_mm: float = WET_WEEK_MM) -> DataFrame:
    """``station``, ``week`` (its Monday) and ``ratio`` of a gauge's total to the median of the other gauges' totals.

    ``readings`` has ``network``, ``station``, ``ts`` and ``value``. All totals of a
    network's week meet in one row, which has as many as the network has gauges.
    """
    totals = readings.where("value IS NOT NULL AND ts IS NOT NULL").groupBy(
        "network", "station", F.to_date(F.date_trunc("week", "ts")).alias("week")
    ).agg(F.round(F.sum("value"), 6).alias("total"))
    weeks = totals.groupBy("network", "week").agg(F.collect_list(F.struct("station", "total")).alias("gauges"))
    single = weeks.select("week", "gauges", F.explode("gauges").alias("own"))
    others = F.array_sort(F.filter("gauges", lambda g: g["station"] != F.col("own.station"))["total"])
    middle = F.size("others") / 2
    median = (F.get("others", F.floor(middle - 0.5).cast("int")) + F.get("others", F.floor(middle).cast("int"))) / 2
    compared = single.withColumn("others", others).where("size(others) > 0").withColumn("median", median)
    return compared.where(F.col("median") >= wet_mm).select("own.station", "week", (F.col("own.total") / F.col("median")).alias("ratio"))


def best_runs(values: np.ndarray, run_cost: float = RUN_COST) -> list[int]:
    """Where the runs end that fit ``values`` best: least squared differences from each run's mean plus ``run_cost`` per run.

    Of equally good divisions the one with the fewest runs counts, then the one
    with the earliest ends.
    """
    n = len(values)
    values = values - values.mean() if n else values
    sums, squares = np.concatenate([[0], np.cumsum(values)]), np.concatenate([[0], np.cumsum(values**2)])
    cost, runs, end = np.zeros(n + 1), np.zeros(n + 1, np.int64), np.zeros(n + 1, np.int64)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = np.round(np.maximum(spread, 0) + run_cost + cost[ends], _DIGITS)
        best = ends[np.lexsort((ends, runs[ends], total))[0]]
        cost[start], runs[start], end[start] = total[best - start - 1], runs[best] + 1, best
    found, at = [], 0
    while at < n:
        at = int(end[at])
        found.append(at)
    return found


def gauge_breaks(readings: DataFrame, run_cost: float = RUN_COST) -> DataFrame:
    """Runs of weeks in which a gauge caught a steady share of its neighbours' rain, for gauges with two runs or more.

    Columns: ``station``, ``first_week``, ``last_week``, ``weeks`` and
    ``mean_ratio``. A task holds one station's weekly ratios, some 50 a year.
    """

    def divide(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week", ignore_index=True)
        ends = best_runs(weeks["ratio"].to_numpy(), run_cost)
        parts = [weeks.iloc[a:b] for a, b in zip([0, *ends], ends)] if len(ends) > 1 else []
        rows = [(p["station"].iloc[0], p["week"].iloc[0], p["week"].iloc[-1], len(p), p["ratio"].mean()) for p in parts]
        return pd.DataFrame(rows, columns=["station", "first_week", "last_week", "weeks", "mean_ratio"])

    return weekly_ratios(readings).groupBy("station").applyInPandas(
        divide, "station string, first_week date, last_week date, weeks bigint, mean_ratio double"
    )
