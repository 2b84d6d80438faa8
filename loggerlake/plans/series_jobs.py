"""Jobs that judge, compare and condense whole series.

The ``*_SQL`` constants state results in DuckDB SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlake.functions.labels import normalize_label
from loggerlake.operators import change_points, charts, counters, rain_extremes, value_ranges, water_balance
from loggerlake.plans.archive_jobs import MERGED_ARCHIVE_SQL, merge_observations
from loggerlake.plans.water_balance_jobs import SPRING_DISCHARGE_SQL, spring_discharge
from loggerlake.schema import KEY
from loggerlake.session import new_job_folder
from loggerlake.sources import tables as T

_RAIN = "source = 'rain_gauge' AND parameter = 'Precipitation'"


def tip_temperatures(spark: SparkSession, root: str) -> DataFrame:
    """Every bucket tip with the air temperature at that moment."""
    return counters.tip_temperatures(T.read_table(spark, root, "counter_log"))


def chart_points(spark: SparkSession, root: str) -> DataFrame:
    """The readings of every merged series that draw its chart by month, day and hour."""
    return charts.chart_points(merge_observations(spark, root, piece="hour"))


def spring_flow_components(spark: SparkSession, root: str) -> DataFrame:
    """The spring's daily discharge, split into slow and quick flow."""
    return water_balance.flow_components(spring_discharge(spark, root))


def gauge_breaks(spark: SparkSession, root: str) -> DataFrame:
    """Runs of weeks between which a gauge began to catch more or less than its neighbours."""
    archived = T.archive(spark, root).where(_RAIN)
    networks = T.catalog(spark, root).where("source = 'rain_gauge'").select("station", "network").distinct()
    study = T.read_table(spark, root, "study_hourly").where(_RAIN).select("network", "station", "ts", "value")
    return change_points.gauge_breaks(study.unionByName(archived.join(networks, "station").select("network", "station", "ts", "value")))


def heavy_rain_levels(spark: SparkSession, root: str) -> DataFrame:
    """Rain that each study gauge gets within 1, 6 and 24 hours once in 1 to 10 years; clogged hours count as missing."""
    rain = T.read_table(spark, root, "study_hourly").where(_RAIN).select("station", "ts", "value")
    notes = T.read_table(spark, root, "study_notes").where(normalize_label("label") == "clogged")
    clogged = notes.groupBy("station").agg(F.collect_set(F.struct("start_ts", "end_ts")).alias("clogged"))
    inside = F.exists("clogged", lambda r: (r["start_ts"] <= F.col("ts")) & (F.col("ts") < r["end_ts"]))
    usable = F.when(~F.coalesce(inside, F.lit(False)), F.col("value"))
    return rain_extremes.heavy_rain_levels(rain.join(clogged, "station", "left").select("station", "ts", usable.alias("value")))


def learn_value_ranges_to(spark: SparkSession, readings: DataFrame, path: str, earlier: str | None = None) -> DataFrame:
    """Store what ``readings`` teach about each series and season in the new folder ``path``, and read it back.

    ``earlier`` names a folder of what was learned before; it is added without
    reading earlier readings again, and stays as it is.
    """
    learned = value_ranges.learn_values(readings)
    if earlier:
        learned = value_ranges.add_learned(spark.read.parquet(earlier), learned)
    learned.write.parquet(path)
    return spark.read.parquet(path)


def learned_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Plausible range of each series and season from earlier trips, and how many of the latest trip's readings lie outside.

    What the archive teaches is stored first, and the trips before each series'
    latest one are added to it.
    """
    log = T.observations(spark, root)
    latest = log.groupBy(*KEY).agg(F.max("batch_seq").alias("latest"))
    trips = log.join(latest, KEY)
    folder = new_job_folder(spark, "value-ranges")
    learn_value_ranges_to(spark, T.archive(spark, root), f"{folder}/archive")
    learned = learn_value_ranges_to(spark, trips.where("batch_seq < latest"), f"{folder}/trips", earlier=f"{folder}/archive")
    return value_ranges.count_outside(value_ranges.value_ranges(learned), trips.where("batch_seq = latest"))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect)

TIP_TEMPERATURES_SQL = """
WITH f AS (SELECT *, last_value(counter IGNORE NULLS) OVER (PARTITION BY file ORDER BY row_seq) AS filled FROM counter_log),
t AS (SELECT *, filled - lag(filled) OVER (PARTITION BY file ORDER BY row_seq) AS mm FROM f),
m AS (
  SELECT t.station, t.file, t.row_seq, t.ts, t.mm,
         (SELECT max(struct_pack(ts := c.ts, row_seq := c.row_seq, temperature := c.temperature)) FROM counter_log c
          WHERE c.file = t.file AND c.temperature IS NOT NULL AND c.ts <= t.ts AND c.ts >= t.ts - INTERVAL 30 MINUTE) AS near
  FROM t WHERE t.mm > 0 AND t.ts IS NOT NULL
)
SELECT station, file, row_seq, ts, mm, near.temperature AS temperature, CAST(floor(epoch(ts) - epoch(near.ts)) AS BIGINT) AS age_s FROM m"""

CHART_POINTS_SQL = f"""
WITH r AS (SELECT * FROM ({MERGED_ARCHIVE_SQL}) WHERE value IS NOT NULL),
p AS (
  SELECT *, 'month' AS level, date_trunc('month', ts) AS piece FROM r
  UNION ALL SELECT *, 'day', date_trunc('day', ts) FROM r
  UNION ALL SELECT *, 'hour', date_trunc('hour', ts) FROM r
),
n AS (
  SELECT *, row_number() OVER (w ORDER BY ts) AS a, row_number() OVER (w ORDER BY ts DESC) AS b,
         row_number() OVER (w ORDER BY value, ts) AS c, row_number() OVER (w ORDER BY value DESC, ts) AS d
  FROM p WINDOW w AS (PARTITION BY source, station, parameter, level, piece)
)
SELECT source, station, parameter, level, ts, value FROM n WHERE 1 IN (a, b, c, d)"""

SPRING_FLOW_COMPONENTS_SQL = f"""
WITH RECURSIVE d AS MATERIALIZED (
  SELECT station, day, mean_flow, row_number() OVER (PARTITION BY station ORDER BY day) AS n FROM ({SPRING_DISCHARGE_SQL})
),
s AS (
  SELECT station, day, mean_flow, n, 0.8 * mean_flow AS slow FROM d WHERE n = 1
  UNION ALL
  SELECT d.station, d.day, d.mean_flow, d.n,
         CASE WHEN d.day = s.day + 1 THEN least(d.mean_flow, (0.2 * 0.98 * s.slow + 0.02 * 0.8 * d.mean_flow) / (1 - 0.98 * 0.8))
              ELSE 0.8 * d.mean_flow END
  FROM s JOIN d ON d.station = s.station AND d.n = s.n + 1
)
SELECT station, day, mean_flow, slow, mean_flow - slow AS quick FROM s"""
