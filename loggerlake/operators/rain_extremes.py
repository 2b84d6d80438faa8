"""How much rain falls within some hours once in some years."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOURS, YEARS = (1, 6, 24), (1, 2, 5, 10)
#: Share of a month's hours that must have a value.
LEAST_COVERAGE = 0.9
LEAST_MONTHS = 12


def sample_l_moments(values: Sequence[float]) -> tuple[float, float, float]:
    """Unbiased first and second L-moment and L-skewness; three values at least, not all equal."""
    x = np.sort(np.asarray(values, np.float64))
    n, rank = len(x), np.arange(len(x))
    b0 = x.mean()
    b1 = (rank / (n - 1) * x).mean()
    b2 = (rank * (rank - 1) / ((n - 1) * (n - 2)) * x).mean()
    scale = 2 * b1 - b0
    return b0, scale, (6 * b2 - 6 * b1 + b0) / scale


def extreme_value_shape(skewness: float) -> float:
    """The shape of the generalised extreme value distribution with this L-skewness (positive: bounded above)."""

    def skewness_of(shape: float) -> float:
        ratio = math.log(3) / math.log(2) if abs(shape) < 1e-12 else math.expm1(-shape * math.log(3)) / math.expm1(-shape * math.log(2))
        return 2 * ratio - 3

    low, high = -1 + 1e-12, 1.0  # skewness falls as the shape grows
    while skewness_of(high) > skewness and high < 512:
        high *= 2
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if skewness_of(middle) > skewness else (low, middle)
    return (low + high) / 2


def extreme_levels(maxima: Sequence[float], years: Sequence[int] = YEARS) -> list[float | None]:
    """The fitted value that a month exceeds once in so many years; None for short records and equal maxima."""
    if len(maxima) < LEAST_MONTHS or min(maxima) == max(maxima):
        return [None] * len(years)
    mean, scale, skewness = sample_l_moments(maxima)
    shape = extreme_value_shape(skewness)
    reduced = [-math.log(1 - 1 / (12 * y)) for y in years]
    if abs(shape) < 1e-9:
        width = scale / math.log(2)
        return [mean - width * (np.euler_gamma + math.log(r)) for r in reduced]
    gamma = math.gamma(1 + shape)
    width = scale * shape / (-math.expm1(-shape * math.log(2)) * gamma)
    return [mean + width * (gamma - r**shape) / shape for r in reduced]


def monthly_maxima(hourly: DataFrame, hours: Sequence[int] = HOURS) -> DataFrame:
    """``station``, ``month`` and for each of ``hours`` the largest sum that ends in the month, as ``h<hours>``.

    ``hourly`` has ``station``, ``ts`` and ``value`` and one row per hour. Null
    values and missing hours add nothing; a month needs values for
    ``LEAST_COVERAGE`` of its hours. Each month also gets the last hours of the
    month before it, so that a task holds a station's month, not its whole series.
    """
    reach = max(hours) - 1
    month = F.trunc(F.to_date("ts"), "month")
    usable = hourly.where("value IS NOT NULL AND ts IS NOT NULL").select("station", "ts", "value", month.alias("month"))
    hours_left = (F.unix_seconds(F.to_timestamp(F.add_months("month", 1))) - F.unix_seconds("ts")) / 3600
    carried = usable.where(hours_left <= reach).withColumn("month", F.add_months("month", 1))
    # a month may begin with missing hours, where sums over earlier rain still end
    first = usable.select("station", "month").distinct().select("station", F.to_timestamp("month").alias("ts"), F.lit(0.0).alias("value"), "month")
    rows = (
        usable.withColumn("counts", F.lit(1)).unionByName(carried.withColumn("counts", F.lit(0))).unionByName(first.withColumn("counts", F.lit(0)))
    )
    by_time = Window.partitionBy("station", "month").orderBy(F.unix_seconds("ts"))
    sums = rows.select(
        "station", "month", "ts", "counts", *[F.sum("value").over(by_time.rangeBetween(-3600 * (h - 1), 0)).alias(f"h{h}") for h in hours]
    )
    inside = month == F.col("month")
    found = sums.groupBy("station", "month").agg(F.sum("counts").alias("present"), *[F.max(F.when(inside, F.col(f"h{h}"))).alias(f"h{h}") for h in hours])
    in_month = F.dayofmonth(F.last_day("month")) * 24
    return found.where(F.col("present") >= LEAST_COVERAGE * in_month).drop("present")


def heavy_rain_levels(hourly: DataFrame, hours: Sequence[int] = HOURS, years: Sequence[int] = YEARS) -> DataFrame:
    """``station``, ``hours``, ``years``, ``months`` (maxima) and ``level_mm`` that is reached once in so many years.

    A generalised extreme value distribution is fitted to the monthly maxima by
    their L-moments. Every station of ``hourly`` has its rows, with a null level if
    it has too few months or if all maxima are equal.
    """
    maxima = monthly_maxima(hourly, hours)
    by_station = hourly.select("station").distinct().join(
        maxima.groupBy("station").agg(*[F.collect_list(f"h{h}").alias(f"h{h}") for h in hours]), "station", "left"
    )
    lists = F.explode(F.array(*[F.struct(F.lit(h).alias("hours"), F.coalesce(f"h{h}", F.array()).alias("maxima")) for h in hours]))
    single = by_station.select("station", lists.alias("of")).select("station", "of.*")

    @F.pandas_udf("array<double>")
    def fitted(columns: pd.Series) -> pd.Series:
        return columns.map(lambda maxima: extreme_levels(maxima, years))

    levels = F.arrays_zip(F.array(*map(F.lit, years)).alias("years"), fitted("maxima").alias("level_mm"))
    return single.select("station", "hours", F.size("maxima").cast("bigint").alias("months"), F.explode(levels).alias("at")).select(
        "station", "hours", "at.years", "months", "at.level_mm"
    )
