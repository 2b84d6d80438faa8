"""Structured Streaming views over the ingest log.

Each live view reads the observations log as a file stream. A micro-batch is
reduced with built-in aggregates to the few facts that later rows can still
change, and these are appended to the view's Parquet table: the winning row of
each rain reading, the latest reading of each series, or the spans of time that
a series covers without a gap. The view combines the facts of all micro-batches.

Every combination is a maximum or a union, so the order of arrival doesn't
matter, corrections may come arbitrarily late, and a micro-batch that is written
again after a stop changes nothing. Table and checkpoint live in the shared
checkpoint folder, so a stopped job resumes where it left off; no state is held
in executors between micro-batches.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loggerlake.schema import FIELD_NOTE_SCHEMA, KEY, OBSERVATION_SCHEMA, ORDER
from loggerlake.session import job_folder

__all__ = [
    "observation_stream",
    "reduce_to_end",
    "streaming_hourly_precipitation",
    "streaming_latest_reading",
    "streaming_gap_alerts",
    "streaming_masked_rain",
]

#: Readings further apart than this are a gap, in seconds.
MAX_GAP_S = 3600


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, root: str, name: str, schema: StructType, files_per_trigger: int = 1000) -> DataFrame:
    """An input table as a stream of newly arrived files.

    A table may be a folder of Parquet files; one that is kept as a single
    Parquet file is streamed from its folder with a name filter.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root.rstrip("/"))


def observation_stream(spark: SparkSession, root: str, files_per_trigger: int = 1000) -> DataFrame:
    """The observations log as a stream of newly arrived files."""
    return table_stream(spark, root, "observations", OBSERVATION_SCHEMA, files_per_trigger)


def reduce_to_end(stream: DataFrame, reduce: Callable[[DataFrame], DataFrame], folder: str) -> DataFrame:
    """Append ``reduce`` of each micro-batch to the table in ``folder`` until all available input is processed.

    Returns the whole table. A micro-batch may appear in it twice if a run
    stopped just after writing it, so readers combine rows in a way that
    repeated rows don't change.
    """
    spark = stream.sparkSession
    table = f"{folder}/facts"
    schema = reduce(spark.createDataFrame([], stream.schema)).schema

    def append(batch: DataFrame, _: int) -> None:
        reduce(batch).write.mode("append").parquet(table)

    spark.createDataFrame([], schema).write.mode("ignore").parquet(table)
    (
        stream.writeStream.foreachBatch(append)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return spark.read.schema(schema).parquet(table)


def rain_readings(obs: DataFrame) -> DataFrame:
    """The last row in arrival order of every rain reading time."""
    rain = obs.where("source = 'rain_gauge' AND parameter = 'Precipitation' AND ts IS NOT NULL AND value IS NOT NULL")
    return rain.groupBy("station", "ts").agg(F.max(F.struct(*ORDER, "value")).alias("last"))


def hourly_totals(readings: DataFrame) -> DataFrame:
    """Hourly rain per gauge from the :func:`rain_readings` of any number of micro-batches."""
    winners = readings.groupBy("station", "ts").agg(F.max("last").alias("last"))
    return winners.groupBy("station", F.date_trunc("hour", "ts").alias("hour")).agg(
        F.sum("last.value").alias("total"), F.count(F.lit(1)).alias("readings")
    )


def streaming_hourly_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Hourly rain per gauge, kept current as the log streams in (late rows included)."""
    folder = job_folder(spark, "hourly-rain-readings", root)
    return hourly_totals(reduce_to_end(observation_stream(spark, root), rain_readings, folder))


def latest_readings(obs: DataFrame) -> DataFrame:
    """The latest non-null reading of every series, ties by arrival order."""
    rows = obs.where("ts IS NOT NULL AND value IS NOT NULL")
    return rows.groupBy(*KEY).agg(F.max(F.struct("ts", *ORDER, "value")).alias("last"))


def streaming_latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """The latest non-null reading of every series, kept current as the log streams in."""
    folder = job_folder(spark, "latest-readings", root)
    facts = reduce_to_end(observation_stream(spark, root), latest_readings, folder)
    return facts.groupBy(*KEY).agg(F.max("last").alias("last")).select(*KEY, "last.ts", "last.value")


def _seconds_between(start: str, end: str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1_000_000


def covered_spans(obs: DataFrame) -> DataFrame:
    """``first`` and ``last`` time of each stretch of readings without a gap, per series and day.

    Days are cut apart so that no task orders a whole series.
    """
    times = obs.where("ts IS NOT NULL AND value IS NOT NULL").select(*KEY, F.to_date("ts").alias("day"), "ts")
    by_time = Window.partitionBy(*KEY, "day").orderBy("ts")
    opens = F.coalesce(_seconds_between("before", "ts") > MAX_GAP_S, F.lit(True))
    return (
        times.withColumn("before", F.lag("ts").over(by_time))
        .withColumn("span", F.count_if(opens).over(by_time))
        .groupBy(*KEY, "day", "span")
        .agg(F.min("ts").alias("first"), F.max("ts").alias("last"))
        .select(*KEY, "first", "last")
    )


def gaps_between(spans: DataFrame) -> DataFrame:
    """Gaps that the :func:`covered_spans` of any number of micro-batches leave in each series.

    No gap can open inside a span, whatever readings come later, so a gap
    starts where all spans so far have ended.
    """
    earlier = Window.partitionBy(*KEY).orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    ordered = spans.groupBy(*KEY, "first").agg(F.max("last").alias("last"))
    seconds = _seconds_between("gap_start", "gap_end")
    return (
        ordered.select(*KEY, F.max("last").over(earlier).alias("gap_start"), F.col("first").alias("gap_end"))
        .where(seconds > MAX_GAP_S)
        .select("*", seconds.cast("bigint").alias("seconds"))
    )


def streaming_gap_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Gaps over an hour in every series, kept current as the log streams in."""
    folder = job_folder(spark, "covered-spans", root)
    return gaps_between(reduce_to_end(observation_stream(spark, root), covered_spans, folder))


def mask_notes(notes: DataFrame) -> DataFrame:
    """Ranges in which a gauge's rain readings are unusable."""
    masks = notes.where("action = 'mask' AND start_ts IS NOT NULL AND (parameter IS NULL OR parameter = 'Precipitation')")
    return masks.select("station", "start_ts", "end_ts").distinct()


def masked_daily_rain(readings: DataFrame, masks: DataFrame) -> DataFrame:
    """Daily rain without masked readings, from the facts of any number of micro-batches of both streams.

    A day is worked out from the latest facts of both, so a note that arrives
    after its readings withdraws them. A day's ``total`` is null if all are masked.
    """
    ranges = masks.groupBy("station").agg(F.collect_set(F.struct("start_ts", "end_ts")).alias("ranges"))
    winners = readings.groupBy("station", "ts").agg(F.max("last").alias("last")).join(ranges, "station", "left")
    covers = F.exists("ranges", lambda r: (r["start_ts"] <= F.col("ts")) & (r["end_ts"].isNull() | (F.col("ts") < r["end_ts"])))
    return (
        winners.select("station", F.to_date("ts").alias("day"), "last.value", F.coalesce(covers, F.lit(False)).alias("is_masked"))
        .groupBy("station", "day")
        .agg(
            F.sum(F.when(~F.col("is_masked"), F.col("value"))).alias("total"),
            F.count_if(~F.col("is_masked")).alias("readings"),
            F.count_if("is_masked").alias("masked"),
        )
    )


def streaming_masked_rain(spark: SparkSession, root: str) -> DataFrame:
    """Daily rain per gauge, kept right while readings and mask notes stream in, in any order."""
    readings = reduce_to_end(observation_stream(spark, root), rain_readings, job_folder(spark, "masked-rain-readings", root))
    notes = table_stream(spark, root, "field_notes", FIELD_NOTE_SCHEMA)
    return masked_daily_rain(readings, reduce_to_end(notes, mask_notes, job_folder(spark, "mask-notes", root)))


# ---------------------------------------------------------------------------
# Result SQL for the final views (DuckDB dialect)

STREAMING_HOURLY_PRECIPITATION_SQL = """
WITH r AS (SELECT DISTINCT * FROM observations WHERE source = 'rain_gauge' AND parameter = 'Precipitation'
           AND ts IS NOT NULL AND value IS NOT NULL),
w AS (SELECT *, row_number() OVER (PARTITION BY station, ts ORDER BY batch_seq DESC, file DESC, row_seq DESC) AS rn FROM r)
SELECT station, date_trunc('hour', ts) AS hour, sum(value) AS total, count(*) AS readings FROM w WHERE rn = 1 GROUP BY ALL"""

STREAMING_LATEST_READING_SQL = """
WITH w AS (SELECT *, row_number() OVER (PARTITION BY source, station, parameter
                                        ORDER BY ts DESC, batch_seq DESC, file DESC, row_seq DESC) AS rn
           FROM observations WHERE ts IS NOT NULL AND value IS NOT NULL)
SELECT source, station, parameter, ts, value FROM w WHERE rn = 1"""

STREAMING_GAP_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT source, station, parameter, ts FROM observations WHERE ts IS NOT NULL AND value IS NOT NULL),
n AS (SELECT *, lead(ts) OVER (PARTITION BY source, station, parameter ORDER BY ts) AS nxt FROM t)
SELECT source, station, parameter, ts AS gap_start, nxt AS gap_end, CAST(epoch(nxt) - epoch(ts) AS BIGINT) AS seconds
FROM n WHERE nxt IS NOT NULL AND epoch(nxt) - epoch(ts) > 3600"""

STREAMING_MASKED_RAIN_SQL = """
WITH r AS (SELECT DISTINCT * FROM observations WHERE source = 'rain_gauge' AND parameter = 'Precipitation'
           AND ts IS NOT NULL AND value IS NOT NULL),
w AS (SELECT * FROM r QUALIFY row_number() OVER (PARTITION BY station, ts ORDER BY batch_seq DESC, file DESC, row_seq DESC) = 1),
m AS (SELECT w.*, EXISTS (SELECT 1 FROM field_notes n WHERE n.station = w.station AND n.action = 'mask'
                          AND (n.parameter IS NULL OR n.parameter = 'Precipitation')
                          AND n.start_ts <= w.ts AND (n.end_ts IS NULL OR w.ts < n.end_ts)) AS hidden FROM w)
SELECT station, CAST(ts AS DATE) AS day, sum(value) FILTER (NOT hidden) AS total,
       count(*) FILTER (NOT hidden) AS readings, count(*) FILTER (hidden) AS masked
FROM m GROUP BY ALL"""
