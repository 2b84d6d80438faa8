"""Series reduced to the readings that draw the same line chart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlake.schema import KEY

LEVELS = ("month", "day", "hour")
_KEPT = ("first", "last", "lowest", "highest")


def _reading() -> Column:
    """A reading that sorts by its value, the earlier one above the later among equal values."""
    return F.struct("value", (-F.unix_micros("ts")).alias("age"), "ts")


def chart_points(readings: DataFrame) -> DataFrame:
    """First, last, lowest and highest reading of every month, day and hour of each series.

    Columns: the series, ``level``, ``ts`` and ``value``; among equal values the
    earliest is the lowest or highest, and each reading appears once per level.
    Null values are left out. All readings are reduced to their hours first;
    months and days are put together from those. Readings that have a column
    ``hour`` and lie together by it are not shuffled before they are reduced.
    """
    by_time, low = F.struct("ts", "value"), F.struct("value", "ts")
    if "hour" not in readings.columns:
        readings = readings.withColumn("hour", F.date_trunc("hour", "ts"))
    hours = (
        readings.where("value IS NOT NULL")
        .groupBy(*KEY, "hour")
        .agg(F.min(by_time).alias("first"), F.max(by_time).alias("last"), F.min(low).alias("lowest"), F.max(_reading()).alias("highest"))
    )
    pieces = F.explode(F.array(*[F.struct(F.lit(level).alias("level"), F.date_trunc(level, "hour").alias("piece")) for level in LEVELS]))
    kept = (
        hours.select(*KEY, pieces.alias("of"), *_KEPT)
        .groupBy(*KEY, "of")
        .agg(F.min("first").alias("first"), F.max("last").alias("last"), F.min("lowest").alias("lowest"), F.max("highest").alias("highest"))
    )
    points = F.array_distinct(F.array(*[F.struct(F.col(f"{k}.ts").alias("ts"), F.col(f"{k}.value").alias("value")) for k in _KEPT]))
    return kept.select(*KEY, F.col("of.level").alias("level"), F.explode(points).alias("point")).select(*KEY, "level", "point.*")
