"""Jobs that work out a catchment's water balance from the published series.

The ``*_SQL`` constants state the same results in DuckDB SQL over the input tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loggerlake.operators import water_balance as W
from loggerlake.plans.analytics_jobs import PUBLISH_CLEAN_SERIES_SQL, publish_clean_series
from loggerlake.sources import tables as T


def areal_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Daily rain over each network's whole area, from its cleaned gauges."""
    rain = publish_clean_series(spark, root).where("source = 'rain_gauge' AND parameter = 'Precipitation'")
    return W.areal_precipitation(rain, T.catalog(spark, root).where("source = 'rain_gauge'"))


def spring_discharge(spark: SparkSession, root: str) -> DataFrame:
    """Daily discharge over the spring's weir, from the cleaned water level."""
    return W.weir_discharge(publish_clean_series(spark, root).where("source = 'pressure' AND parameter = 'wl'"))


SPRING_DISCHARGE_SQL = f"""
SELECT station, CAST(ts AS DATE) AS day, count(*) AS readings,
       min(1400 * pow(value, 2.5)) AS min_flow, avg(1400 * pow(value, 2.5)) AS mean_flow, max(1400 * pow(value, 2.5)) AS max_flow
FROM ({PUBLISH_CLEAN_SERIES_SQL})
WHERE source = 'pressure' AND parameter = 'wl' AND value IS NOT NULL GROUP BY 1, 2"""

AREAL_PRECIPITATION_SQL = f"""
WITH g AS (SELECT DISTINCT network, station, lat, lon FROM series_catalog WHERE source = 'rain_gauge'),
t AS (
  SELECT g.network, g.station, CAST(p.ts AS DATE) AS day, sum(p.value) AS total
  FROM ({PUBLISH_CLEAN_SERIES_SQL}) p JOIN g USING (station)
  WHERE p.source = 'rain_gauge' AND p.parameter = 'Precipitation' AND p.value IS NOT NULL GROUP BY ALL
),
box AS (
  SELECT network, CAST(floor(round(min(lat) * 100, 6)) AS BIGINT) AS y0, CAST(ceil(round(max(lat) * 100, 6)) AS BIGINT) AS y1,
         CAST(floor(round(min(lon) * 100, 6)) AS BIGINT) AS x0, CAST(ceil(round(max(lon) * 100, 6)) AS BIGINT) AS x1
  FROM g GROUP BY network
),
ys AS (SELECT network, x0, x1, unnest(generate_series(y0, y1)) AS y FROM box),
p AS (SELECT network, y, unnest(generate_series(x0, x1)) AS x FROM ys),
d AS (
  SELECT p.network, p.x, p.y, g.station,
         round(2 * 6371 * asin(least(1, sqrt(pow(sin(radians(g.lat - p.y / 100) / 2), 2)
           + cos(radians(g.lat)) * cos(radians(p.y / 100)) * pow(sin(radians(g.lon - p.x / 100) / 2), 2)))), 6) AS km
  FROM p JOIN g USING (network)
),
n AS (
  SELECT t.network, t.day, d.x, d.y, arg_min(t.total, (d.km, t.station)) AS mm
  FROM t JOIN d USING (network, station) GROUP BY ALL
),
a AS (SELECT network, day, avg(mm) AS area_mm FROM n GROUP BY ALL)
SELECT a.network, a.day, count(*) AS gauges, a.area_mm FROM a JOIN t USING (network, day) GROUP BY ALL"""
