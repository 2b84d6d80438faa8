"""Overlapping downloads of one logger whose clocks differ by whole hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Clocks are wrong by so many hours at most.
MAX_SHIFT_H = 3


def shift_votes(downloads: DataFrame, max_shift_h: int = MAX_SHIFT_H) -> DataFrame:
    """How many readings of each download equal one of the download before it, for each difference of their clocks.

    Columns: ``station``, ``download`` and ``votes`` (map of hours to number).
    Only readings above 0 vote, as dry hours look alike. They meet on station and
    time, so a long series is spread over all tasks.
    """
    numbered = downloads.select("station", "download").distinct().withColumn(
        "before", F.lag("download").over(Window.partitionBy("station").orderBy("download"))
    )
    wet = downloads.where("value > 0 AND ts IS NOT NULL").select("station", "download", "ts", "value").distinct()
    hours = F.explode(F.sequence(F.lit(-2 * max_shift_h), F.lit(2 * max_shift_h)))
    later = (
        wet.join(numbered.where("before IS NOT NULL"), ["station", "download"])
        .select("station", "download", F.col("before"), "value", "ts", hours.alias("hours"))
        .withColumn("ts", F.timestamp_micros(F.unix_micros("ts") - F.col("hours").cast("bigint") * 3_600_000_000))
    )
    votes = later.join(wet.withColumnRenamed("download", "before"), ["station", "before", "ts", "value"])
    counted = votes.groupBy("station", "download", "hours").agg(F.count(F.lit(1)).alias("n"))
    maps = counted.groupBy("station", "download").agg(F.map_from_entries(F.collect_list(F.struct("hours", "n"))).alias("votes"))
    return numbered.select("station", "download").join(maps, ["station", "download"], "left")


def clock_corrections(votes: DataFrame, max_shift_h: int = MAX_SHIFT_H) -> DataFrame:
    """``station``, ``download`` and ``moved_h``: by how many hours each download must be moved back.

    The first download of a station is right. Each later one is compared with the
    one before it as already put right; if several hours have equally many votes,
    the smallest shift counts, then the one back in time. A station has one short
    map per download here, not its readings.
    """
    by_preference = sorted(range(-max_shift_h, max_shift_h + 1), key=lambda h: (abs(h), -h))

    def best(votes: Column, before: Column) -> Column:
        found = [
            F.struct(F.coalesce(F.try_element_at(votes, F.lit(h) - before), F.lit(0)).alias("n"), F.lit(-rank).alias("rank"), F.lit(h).alias("moved_h"))
            for rank, h in enumerate(by_preference)
        ]
        return F.array_max(F.array(*found))["moved_h"]

    def add(done: Column, download: Column) -> Column:
        before = F.element_at(done, -1)["moved_h"]
        moved = F.when(F.size(done) == 0, F.lit(0)).otherwise(best(download["votes"], F.coalesce(before, F.lit(0))))
        return F.concat(done, F.array(F.struct(download["download"].alias("download"), moved.alias("moved_h"))))

    # maps can't be sorted, so they travel as lists of their entries
    ordered = votes.groupBy("station").agg(
        F.array_sort(F.collect_list(F.struct("download", F.map_entries("votes").alias("votes")))).alias("downloads")
    )
    kind = dict(votes.dtypes)["download"]
    start = F.array().cast(f"array<struct<download:{kind},moved_h:int>>")
    as_maps = F.transform("downloads", lambda d: F.struct(d["download"].alias("download"), F.map_from_entries(d["votes"]).alias("votes")))
    corrected = ordered.select("station", F.explode(F.aggregate(as_maps, start, add)).alias("found"))
    return corrected.select("station", "found.*")


def merge_shifted_downloads(downloads: DataFrame, max_shift_h: int = MAX_SHIFT_H) -> DataFrame:
    """One row per station and true time of overlapping downloads whose clocks may be off by whole hours.

    ``downloads`` has ``station``, ``download`` (which orders a station's
    downloads), ``ts`` and ``value``. The last download that holds a time wins;
    ``download`` and ``moved_h`` tell which one it was and how far it was moved.
    """
    corrections = clock_corrections(shift_votes(downloads, max_shift_h), max_shift_h)
    moved = downloads.where("ts IS NOT NULL").join(corrections, ["station", "download"])
    true_time = F.timestamp_micros(F.unix_micros("ts") - F.col("moved_h").cast("bigint") * 3_600_000_000)
    return (
        moved.groupBy("station", true_time.alias("ts"))
        .agg(F.max(F.struct("download", "moved_h", "value")).alias("last"))
        .select("station", "ts", "last.value", "last.download", "last.moved_h")
    )
