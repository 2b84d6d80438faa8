"""Plausible value ranges learned from earlier readings, kept as mergeable sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlake.schema import KEY

SEASONS = {"DJF": (12, 1, 2), "MAM": (3, 4, 5), "JJA": (6, 7, 8), "SON": (9, 10, 11)}
#: Values a sketch keeps at its top level. Ranks are then off by about 0.03 percent, and exact for fewer values.
SKETCH_SIZE = 20_000
LOW, HIGH = 0.005, 0.995


def season(ts: str = "ts") -> Column:
    """The season of a time by its month, all years alike."""
    months = [F.when(F.month(ts).isin(*months), name) for name, months in SEASONS.items()]
    return F.coalesce(*months)


def learn_values(readings: DataFrame) -> DataFrame:
    """``sketch`` of the values of every series and season; rows without a time or value are left out."""
    usable = readings.where("ts IS NOT NULL AND value IS NOT NULL")
    return usable.groupBy(*KEY, season().alias("season")).agg(F.kll_sketch_agg_double("value", F.lit(SKETCH_SIZE)).alias("sketch"))


def add_learned(earlier: DataFrame, further: DataFrame) -> DataFrame:
    """Sketches of both tables together; the readings behind them aren't needed."""
    return earlier.unionByName(further).groupBy(*KEY, "season").agg(F.kll_merge_agg_double("sketch").alias("sketch"))


def value_ranges(learned: DataFrame) -> DataFrame:
    """``n``, ``lo`` and ``hi`` of every series and season: values that few earlier ones lie beyond."""
    n = F.kll_sketch_get_n_double("sketch")
    bounds = [F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name) for name, rank in (("lo", LOW), ("hi", HIGH))]
    return learned.select(*KEY, "season", n.alias("n"), *bounds)


def count_outside(ranges: DataFrame, readings: DataFrame) -> DataFrame:
    """``ranges`` with ``new_readings`` and how many of these lie ``outside``."""
    usable = readings.where("ts IS NOT NULL AND value IS NOT NULL").select(*KEY, season().alias("season"), "value")
    key = [*KEY, "season"]
    counted = (
        usable.groupBy(*key, "value")  # equal values are judged once
        .agg(F.count(F.lit(1)).alias("times"))
        .join(ranges.select(*key, "lo", "hi"), key)
        .groupBy(*key)
        .agg(F.sum("times").alias("new_readings"), F.sum(F.when((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")), F.col("times"))).alias("outside"))
    )
    return ranges.join(counted, key, "left").fillna(0, ["new_readings", "outside"])
