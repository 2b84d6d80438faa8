"""Station jobs: nearest gauges, alias resolution and overlapping field-log ranges.

Each job takes ``(spark, root)``; the ``*_SQL`` constants state the same
results in DuckDB SQL for the tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loggerlake.operators import stations as ST
from loggerlake.sources import tables as T


def nearest_gauge(spark: SparkSession, root: str) -> DataFrame:
    """The nearest rain gauge of every other catalogue station."""
    return ST.nearest_gauge(T.catalog(spark, root))


def resolve_station_alias(spark: SparkSession, root: str) -> DataFrame:
    """Field-log station texts mapped to catalogue stations."""
    return ST.resolve_station_alias(
        T.read_table(spark, root, "field_notes"), T.read_table(spark, root, "station_aliases"), T.catalog(spark, root)
    )


def resolve_alias_chains(spark: SparkSession, root: str) -> DataFrame:
    """Every alias followed through renames to its catalogue station."""
    return ST.resolve_alias_chains(T.read_table(spark, root, "station_aliases"), T.catalog(spark, root))


def overlapping_field_notes(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of mask or flag notes on one station with intersecting ranges."""
    return ST.overlapping_notes(T.read_table(spark, root, "field_notes"))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect)

NEAREST_GAUGE_SQL = """
WITH st AS (SELECT DISTINCT station, source, lat, lon FROM series_catalog),
p AS (SELECT DISTINCT station, lat, lon FROM st WHERE source <> 'rain_gauge'),
g AS (SELECT DISTINCT station AS gauge, lat, lon FROM st WHERE source = 'rain_gauge'),
d AS (
  SELECT p.station, g.gauge,
         2 * 6371 * asin(least(sqrt(pow(sin(radians(g.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(g.lat)) * pow(sin(radians(g.lon - p.lon) / 2), 2)), 1)) AS km
  FROM p, g
)
SELECT station, gauge, km FROM d QUALIFY row_number() OVER (PARTITION BY station ORDER BY km, gauge) = 1"""

RESOLVE_STATION_ALIAS_SQL = """
WITH names AS (SELECT DISTINCT lower(trim(station)) AS k, station FROM series_catalog),
cat AS (SELECT k, CASE WHEN count(*) = 1 THEN min(station) END AS station FROM names GROUP BY k),
al AS (
  SELECT lower(trim(a.alias)) AS k, CASE WHEN count(DISTINCT c.station) = 1 THEN min(c.station) END AS target
  FROM station_aliases a JOIN names c ON c.k = lower(trim(a.station)) GROUP BY 1
)
SELECT n.note_id, n.station, CASE WHEN c.k IS NULL THEN al.target ELSE c.station END AS resolved
FROM field_notes n LEFT JOIN cat c ON c.k = lower(trim(n.station)) LEFT JOIN al ON al.k = lower(trim(n.station))"""

RESOLVE_ALIAS_CHAINS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT lower(trim(alias)) AS a, lower(trim(station)) AS t FROM station_aliases),
s AS (SELECT a, CASE WHEN count(DISTINCT t) = 1 THEN min(t) END AS nxt, count(DISTINCT t) > 1 AS fork FROM e GROUP BY a),
cat AS (SELECT DISTINCT lower(trim(station)) AS t, station FROM series_catalog),
walk(alias, cur, hops, fork) AS (
  SELECT a, a, 0, false FROM s
  UNION ALL
  SELECT w.alias, s.nxt, w.hops + 1, s.fork FROM walk w JOIN s ON s.a = w.cur
  WHERE NOT w.fork AND (w.hops = 0 OR w.cur NOT IN (SELECT t FROM cat)) AND w.hops <= (SELECT count(*) FROM s)
),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY alias ORDER BY hops DESC) = 1)
SELECT l.alias,
       CASE WHEN NOT l.fork AND l.hops > 0 THEN c.station END AS final,
       CAST(CASE WHEN NOT l.fork AND l.hops > 0 AND c.station IS NOT NULL THEN l.hops END AS INT) AS hops
FROM last l LEFT JOIN cat c ON c.t = l.cur"""

OVERLAPPING_FIELD_NOTES_SQL = """
WITH n AS (SELECT * FROM field_notes WHERE action IN ('mask', 'flag') AND start_ts IS NOT NULL
           AND (end_ts IS NULL OR end_ts >= start_ts))
SELECT a.station, a.note_id AS note_a, b.note_id AS note_b,
       greatest(a.start_ts, b.start_ts) AS overlap_start,
       CASE WHEN a.end_ts IS NULL THEN b.end_ts WHEN b.end_ts IS NULL THEN a.end_ts ELSE least(a.end_ts, b.end_ts) END AS overlap_end
FROM n a JOIN n b ON a.station = b.station AND a.note_id < b.note_id
 AND (a.parameter IS NULL OR b.parameter IS NULL OR a.parameter = b.parameter)
 AND greatest(a.start_ts, b.start_ts) < coalesce(CASE WHEN a.end_ts IS NULL THEN b.end_ts WHEN b.end_ts IS NULL THEN a.end_ts
                                                      ELSE least(a.end_ts, b.end_ts) END, TIMESTAMP '9999-12-31')"""
