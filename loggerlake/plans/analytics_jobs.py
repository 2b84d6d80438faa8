"""Hydrological and quality jobs over the archive, the ingest log and side tables.

Each job takes ``(spark, root)`` and returns a lazy DataFrame. The
``*_SQL`` constants state the same result in DuckDB SQL over the input
tables registered as views under their names; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlake.operators import hydro as H
from loggerlake.operators import merge as M
from loggerlake.operators import quality as Q
from loggerlake.schema import ARCHIVE_COLUMNS, KEY
from loggerlake.plans.archive_jobs import ARRIVALS_SQL, RESOLVED_SQL
from loggerlake.session import new_job_folder
from loggerlake.sources import tables as T


def _arch(spark: SparkSession, root: str) -> DataFrame:
    return T.archive(spark, root)


def daily_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Daily rain total and reading count per gauge."""
    return H.daily_precipitation(_arch(spark, root))


def monthly_precipitation(spark: SparkSession, root: str) -> DataFrame:
    """Monthly rain total per gauge with day coverage."""
    return H.monthly_precipitation(_arch(spark, root))


def hourly_means(spark: SparkSession, root: str) -> DataFrame:
    """Every series resampled to hourly means (sums for precipitation)."""
    return H.hourly_means(_arch(spark, root))


def rolling_precipitation_max(spark: SparkSession, root: str) -> DataFrame:
    """Intensity-duration maxima per gauge and year."""
    return H.rolling_precipitation_max(_arch(spark, root))


def rain_events(spark: SparkSession, root: str) -> DataFrame:
    """Rain events separated by six dry hours."""
    return H.rain_events(_arch(spark, root))


def interflow_events(spark: SparkSession, root: str) -> DataFrame:
    """Runs of water at level loggers separated by two dry hours."""
    return H.interflow_events(_arch(spark, root))


def rain_before_interflow(spark: SparkSession, root: str) -> DataFrame:
    """Network rain in the 24 hours before each interflow event."""
    arch = _arch(spark, root)
    return H.rain_before_events(H.interflow_events(arch), arch, T.catalog(spark, root))


def wettest_days_top_k(spark: SparkSession, root: str) -> DataFrame:
    """The ten wettest days per gauge."""
    return H.wettest_days(H.daily_precipitation(_arch(spark, root)), 10)


def flow_duration_curve(spark: SparkSession, root: str) -> DataFrame:
    """Exceedance levels of every pressure station's water level."""
    return H.flow_duration_curve(_arch(spark, root))


def frost_days(spark: SparkSession, root: str) -> DataFrame:
    """Daily temperature range per gauge with frost days marked."""
    return H.frost_days(_arch(spark, root))


def climatology(spark: SparkSession, root: str) -> DataFrame:
    """Mean per series by month of year and hour of day."""
    return H.climatology(_arch(spark, root))


def daily_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Standardised daily anomaly per series."""
    return H.daily_anomaly(_arch(spark, root))


def clogging_suspects(spark: SparkSession, root: str) -> DataFrame:
    """Dry gauge-days while most of the network was wet."""
    return H.clogging_suspects(H.daily_precipitation(_arch(spark, root)), T.catalog(spark, root))


def gauge_pair_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of daily rain between gauges of one network."""
    return H.gauge_pair_correlation(H.daily_precipitation(_arch(spark, root)), T.catalog(spark, root))


def double_mass_curve(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative rain per gauge against its network's cumulative mean."""
    return H.double_mass_curve(H.daily_precipitation(_arch(spark, root)), T.catalog(spark, root))


def series_profile(spark: SparkSession, root: str) -> DataFrame:
    """Rows, nulls, span and range per series in archive and log."""
    return Q.series_profile(_arch(spark, root), T.observations(spark, root))


def series_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Daily minimum, maximum and count per series."""
    return Q.series_envelope(_arch(spark, root))


def completeness_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Share of expected readings per series and month."""
    return Q.completeness_by_month(_arch(spark, root), T.catalog(spark, root))


def find_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Gaps longer than twice the nominal step."""
    return Q.find_gaps(_arch(spark, root), T.catalog(spark, root))


def find_extremes(spark: SparkSession, root: str) -> DataFrame:
    """Log readings outside their plausible range."""
    return Q.find_extremes(T.observations(spark, root), T.read_table(spark, root, "value_bounds"))


def discard_season(spark: SparkSession, root: str) -> DataFrame:
    """The archive without winter precipitation."""
    return Q.discard_season(_arch(spark, root))


def regular_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every series on an even time grid."""
    return Q.regular_grid(_arch(spark, root), T.catalog(spark, root))


def mask_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The archive with field-log masks applied."""
    return Q.mask_ranges(_arch(spark, root), T.read_table(spark, root, "field_notes"))


def flag_ranges(spark: SparkSession, root: str) -> DataFrame:
    """The archive with field-log flags added to the warnings."""
    return Q.flag_ranges(_arch(spark, root), T.read_table(spark, root, "field_notes"))


def value_frequencies(spark: SparkSession, root: str) -> DataFrame:
    """Distinct values per series, most frequent first."""
    return Q.value_frequencies(T.observations(spark, root))


def warning_summary(spark: SparkSession, root: str) -> DataFrame:
    """Normalised warning labels per origin."""
    return Q.warning_summary(
        T.observations(spark, root), T.read_table(spark, root, "archive"), T.read_table(spark, root, "field_notes")
    )


def attach_batch_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Observations with their trip's field-log warnings."""
    return Q.attach_batch_warnings(T.observations(spark, root), T.read_table(spark, root, "field_notes"))


def late_batches(spark: SparkSession, root: str) -> DataFrame:
    """Batches re-delivering older readings."""
    return Q.late_batches(T.observations(spark, root))


def replayed_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows appended twice to the log."""
    return Q.replayed_rows(T.observations(spark, root))


def stuck_sensor_runs(spark: SparkSession, root: str) -> DataFrame:
    """Flatlines of twelve or more equal readings."""
    return Q.stuck_sensor_runs(_arch(spark, root))


def spike_detection(spark: SparkSession, root: str) -> DataFrame:
    """Single-reading spikes."""
    return Q.spike_detection(_arch(spark, root))


def iterative_despike(spark: SparkSession, root: str) -> DataFrame:
    """Rows removed by iterated rolling-median despiking."""
    return Q.iterative_despike(_arch(spark, root))


def sampling_interval(spark: SparkSession, root: str) -> DataFrame:
    """Median sampling step per series and export file."""
    return Q.sampling_interval(T.observations(spark, root))


def clock_errors(spark: SparkSession, root: str) -> DataFrame:
    """Log rows with impossible times."""
    return Q.clock_errors(T.observations(spark, root))


def station_health(spark: SparkSession, root: str) -> DataFrame:
    """Status per catalogue station."""
    return Q.station_health(
        T.catalog(spark, root), _arch(spark, root), T.observations(spark, root), T.read_table(spark, root, "field_notes")
    )


def series_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate monthly percentiles per series."""
    return Q.series_quantiles_approx(_arch(spark, root))


def distinct_times_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct times per series and batch."""
    return Q.distinct_times_approx(T.observations(spark, root))


def wide_export(spark: SparkSession, root: str) -> DataFrame:
    """The archive pivoted to one row per station and time."""
    return Q.wide_export(_arch(spark, root))


def publish_clean_series(spark: SparkSession, root: str) -> DataFrame:
    """Portal-ready series: merged, implausible values nulled, winter rain removed, masked and flagged.

    Rain gauge and level rows left without a value before masking are
    removed (those sources delete empty readings); masking keeps its rows.
    """
    merged = M.resolve_duplicates(
        T.archive_as_arrivals(_arch(spark, root)).unionByName(T.observations_as_arrivals(T.observations(spark, root)))
    ).select(*ARCHIVE_COLUMNS)
    bounded = Q.null_out_of_bounds(merged, T.read_table(spark, root, "value_bounds"))
    kept = Q.discard_season(bounded).where(~(F.col("source").isin("rain_gauge", "level") & F.col("value").isNull()))
    notes = T.read_table(spark, root, "field_notes")
    return Q.flag_ranges(Q.mask_ranges(kept, notes), notes)


def publish_clean_series_to(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the published series to the new folder ``out_path`` as one table per source, partitioned by month."""
    df = publish_clean_series(spark, root).withColumn("month", F.date_format("ts", "yyyy-MM"))
    order = ["source", "month", *KEY, "ts"]
    out = df.repartitionByRange(*order).sortWithinPartitions(*order)
    out.write.partitionBy("source", "month").parquet(out_path)
    return spark.read.parquet(out_path)


def store_clean_series(spark: SparkSession, root: str) -> DataFrame:
    """Write the published series as new tables in the shared job folder, and read them back."""
    return publish_clean_series_to(spark, root, new_job_folder(spark, "clean-series")).select(*ARCHIVE_COLUMNS, "masked")


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect)

_RAIN = "FROM archive WHERE source = 'rain_gauge' AND parameter = 'Precipitation' AND value IS NOT NULL"

DAILY_PRECIPITATION_SQL = f"""
SELECT station, CAST(ts AS DATE) AS day, sum(value) AS total, count(*) AS readings
{_RAIN} GROUP BY ALL"""

MONTHLY_PRECIPITATION_SQL = f"""
SELECT station, CAST(date_trunc('month', ts) AS DATE) AS month, sum(value) AS total,
       count(DISTINCT CAST(ts AS DATE)) AS days_with_data,
       count(DISTINCT CAST(ts AS DATE)) / day(last_day(min(ts))) AS coverage
{_RAIN} GROUP BY 1, 2"""

HOURLY_MEANS_SQL = """
SELECT source, station, parameter, date_trunc('hour', ts) AS hour,
       CASE WHEN parameter = 'Precipitation' THEN sum(value) ELSE avg(value) END AS value, count(*) AS n
FROM archive WHERE value IS NOT NULL GROUP BY 1, 2, 3, 4"""

ROLLING_PRECIPITATION_MAX_SQL = f"""
WITH r AS (SELECT station, ts, value {_RAIN}),
w AS (
  SELECT r1.station, r1.ts, d.minutes, round(sum(r2.value), 9) AS s
  FROM r r1, (VALUES (5), (15), (60), (360), (1440)) d(minutes), r r2
  WHERE r2.station = r1.station AND r2.ts <= r1.ts AND r2.ts > r1.ts - to_minutes(d.minutes)
  GROUP BY ALL
),
m AS (SELECT station, year(ts) AS y, minutes, max(s) AS mx FROM w GROUP BY ALL)
SELECT m.station, CAST(m.y AS INT) AS year, CAST(m.minutes AS INT) AS minutes, m.mx AS max_total, min(w.ts) AS end_ts
FROM m JOIN w ON w.station = m.station AND year(w.ts) = m.y AND w.minutes = m.minutes AND w.s = m.mx
GROUP BY ALL"""

_EVENTS = """
e AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch(ts) - epoch(prev) > {gap} THEN 1 ELSE 0 END)
         OVER (PARTITION BY station ORDER BY ts) AS ev
  FROM (SELECT station, ts, value, lag(ts) OVER (PARTITION BY station ORDER BY ts) AS prev FROM {rows})
)"""

RAIN_EVENTS_SQL = (
    f"WITH wet AS (SELECT station, ts, value {_RAIN} AND value > 0),"
    + _EVENTS.format(gap=6 * 3600, rows="wet")
    + """
SELECT station, min(ts) AS start_ts, max(ts) AS end_ts, sum(value) AS total, max(value) AS peak, count(*) AS wet_readings
FROM e GROUP BY station, ev"""
)

_LEVEL_WET = (
    "wet AS (SELECT station, ts, value FROM archive WHERE source = 'level' AND parameter = 'water_height'"
    " AND value IS NOT NULL AND value > 0)"
)

INTERFLOW_EVENTS_SQL = (
    "WITH "
    + _LEVEL_WET
    + ","
    + _EVENTS.format(gap=2 * 3600, rows="wet")
    + """
SELECT station, min(ts) AS start_ts, max(ts) AS end_ts, max(value) AS peak, count(*) AS readings
FROM e GROUP BY station, ev"""
)

RAIN_BEFORE_INTERFLOW_SQL = (
    "WITH "
    + _LEVEL_WET
    + ","
    + _EVENTS.format(gap=2 * 3600, rows="wet")
    + f""",
ev AS (SELECT station, min(ts) AS start_ts FROM e GROUP BY station, ev),
st AS (SELECT DISTINCT station, source, network FROM series_catalog),
g AS (SELECT station AS gauge, network FROM st WHERE source = 'rain_gauge'),
ng AS (SELECT network, count(*) AS gauges FROM g GROUP BY ALL),
r AS (SELECT station AS gauge, ts, value {_RAIN})
SELECT ev.station, ev.start_ts, CAST(coalesce(ng.gauges, 0) AS BIGINT) AS gauges,
       CASE WHEN coalesce(ng.gauges, 0) = 0 THEN NULL ELSE
         coalesce((SELECT sum(r.value) FROM r JOIN g USING (gauge)
                   WHERE g.network = lv.network AND r.ts >= ev.start_ts - INTERVAL 24 HOUR AND r.ts < ev.start_ts), 0)
         / ng.gauges END AS rain_24h
FROM ev LEFT JOIN (SELECT station, network FROM st WHERE source = 'level') lv USING (station)
LEFT JOIN ng ON ng.network = lv.network"""
)

WETTEST_DAYS_TOP_K_SQL = f"""
WITH d AS (SELECT station, CAST(ts AS DATE) AS day, sum(value) AS total {_RAIN} GROUP BY ALL),
k AS (SELECT *, row_number() OVER (PARTITION BY station ORDER BY total DESC, day) AS rank FROM d)
SELECT station, CAST(rank AS INT) AS rank, day, total FROM k WHERE rank <= 10"""

FLOW_DURATION_CURVE_SQL = """
WITH v AS (
  SELECT station, value, row_number() OVER (PARTITION BY station ORDER BY value DESC) AS pos,
         count(*) OVER (PARTITION BY station) AS n
  FROM archive WHERE source = 'pressure' AND parameter = 'wl' AND value IS NOT NULL
),
p AS (SELECT * FROM (VALUES (1), (5), (10), (25), (50), (75), (90), (95), (99)) t(p))
SELECT v.station, CAST(p.p AS INT) AS p, v.value AS level, v.n
FROM v, p WHERE v.pos = CAST(ceil(p.p * v.n / 100.0) AS BIGINT)"""

FROST_DAYS_SQL = """
SELECT station, CAST(ts AS DATE) AS day, min(value) AS t_min, max(value) AS t_max,
       max(value) - min(value) AS t_range, min(value) < 0 AS frost
FROM archive WHERE source = 'rain_gauge' AND parameter = 'Temperature' AND value IS NOT NULL GROUP BY 1, 2"""

CLIMATOLOGY_SQL = """
SELECT source, station, parameter, CAST(month(ts) AS INT) AS month, CAST(hour(ts) AS INT) AS hour,
       avg(value) AS mean, count(*) AS n
FROM archive WHERE value IS NOT NULL GROUP BY ALL"""

DAILY_ANOMALY_SQL = """
WITH d AS (
  SELECT source, station, parameter, CAST(ts AS DATE) AS day, avg(value) AS daily_mean
  FROM archive WHERE value IS NOT NULL GROUP BY ALL
),
c AS (
  SELECT source, station, parameter, month(day) AS m, avg(daily_mean) AS mu, stddev_pop(daily_mean) AS sd, count(*) AS n
  FROM d GROUP BY ALL
)
SELECT d.source, d.station, d.parameter, d.day, d.daily_mean,
       CASE WHEN c.sd > 0 AND c.n > 1 THEN (d.daily_mean - c.mu) / c.sd END AS z
FROM d JOIN c ON c.source = d.source AND c.station = d.station AND c.parameter = d.parameter AND c.m = month(d.day)"""

CLOGGING_SUSPECTS_SQL = f"""
WITH d AS (SELECT station, CAST(ts AS DATE) AS day, sum(value) AS total {_RAIN} GROUP BY ALL),
g AS (SELECT DISTINCT station, network FROM series_catalog WHERE source = 'rain_gauge'),
dn AS (SELECT d.*, g.network FROM d JOIN g USING (station)),
p AS (
  SELECT a.station, a.day, count(*) AS others, count(*) FILTER (WHERE b.total >= 5) AS wet_others,
         median(b.total) AS median_others
  FROM dn a JOIN dn b ON a.network = b.network AND a.day = b.day AND a.station <> b.station
  WHERE a.total = 0 GROUP BY ALL
)
SELECT * FROM p WHERE others >= 2 AND wet_others * 2 > others"""

GAUGE_PAIR_CORRELATION_SQL = f"""
WITH d AS (SELECT station, CAST(ts AS DATE) AS day, sum(value) AS total {_RAIN} GROUP BY ALL),
g AS (SELECT DISTINCT station, network FROM series_catalog WHERE source = 'rain_gauge'),
pairs AS (SELECT a.network, a.station AS station_a, b.station AS station_b
          FROM g a JOIN g b ON a.network = b.network AND a.station < b.station),
j AS (
  SELECT p.network, p.station_a, p.station_b, x.total AS x, y.total AS y
  FROM pairs p JOIN d x ON x.station = p.station_a JOIN d y ON y.station = p.station_b AND y.day = x.day
),
s AS (SELECT network, station_a, station_b, count(*) AS days, corr(x, y) AS r, var_pop(x) AS vx, var_pop(y) AS vy
      FROM j GROUP BY ALL)
SELECT p.network, p.station_a, p.station_b, CAST(coalesce(s.days, 0) AS BIGINT) AS days,
       CASE WHEN s.days >= 10 AND s.vx > 0 AND s.vy > 0 THEN s.r END AS r
FROM pairs p LEFT JOIN s USING (network, station_a, station_b)"""

SERIES_PROFILE_SQL = """
SELECT source, station, parameter, 'archive' AS scope, count(*) AS rows, count(*) FILTER (WHERE value IS NULL) AS null_values,
       min(ts) AS first_ts, max(ts) AS last_ts, min(value) AS min_value, max(value) AS max_value
FROM archive GROUP BY ALL
UNION ALL
SELECT source, station, parameter, 'log', count(*), count(*) FILTER (WHERE value IS NULL),
       min(ts), max(ts), min(value), max(value)
FROM observations WHERE ts IS NOT NULL GROUP BY ALL"""

SERIES_ENVELOPE_SQL = """
SELECT source, station, parameter, CAST(ts AS DATE) AS day, count(value) AS n, min(value) AS min_value, max(value) AS max_value
FROM archive GROUP BY ALL"""

COMPLETENESS_BY_MONTH_SQL = """
WITH iv AS (SELECT DISTINCT source, station, parameter, interval_s FROM series_catalog WHERE interval_s > 0),
span AS (SELECT source, station, parameter, min(ts) AS f, max(ts) AS l FROM archive GROUP BY ALL),
t AS (  -- every expected time
  SELECT source, station, parameter, unnest(generate_series(f, l, to_seconds(interval_s))) AS ts FROM span JOIN iv USING (source, station, parameter)
),
e AS (SELECT source, station, parameter, CAST(date_trunc('month', ts) AS DATE) AS month, count(*) AS expected FROM t GROUP BY ALL),
p AS (SELECT source, station, parameter, CAST(date_trunc('month', ts) AS DATE) AS month, count(DISTINCT ts) AS present
      FROM archive WHERE value IS NOT NULL GROUP BY ALL)
SELECT e.source, e.station, e.parameter, e.month, e.expected, CAST(coalesce(p.present, 0) AS BIGINT) AS present,
       least(coalesce(p.present, 0) / e.expected, 1.0) AS completeness
FROM e LEFT JOIN p USING (source, station, parameter, month)"""

FIND_GAPS_SQL = """
WITH r AS (
  SELECT source, station, parameter, ts, lead(ts) OVER (PARTITION BY source, station, parameter ORDER BY ts) AS nxt
  FROM archive WHERE value IS NOT NULL
),
iv AS (SELECT DISTINCT ON (source, station, parameter) source, station, parameter, interval_s FROM series_catalog)
SELECT r.source, r.station, r.parameter, r.ts AS gap_start, r.nxt AS gap_end, CAST(epoch(r.nxt) - epoch(r.ts) AS BIGINT) AS seconds
FROM r LEFT JOIN iv USING (source, station, parameter)
WHERE r.nxt IS NOT NULL AND epoch(r.nxt) - epoch(r.ts) > coalesce(iv.interval_s * 2, 3600)"""

FIND_EXTREMES_SQL = """
SELECT o.source, o.station, o.parameter, o.ts, o.value, o.batch_seq, o.file, o.row_seq,
       CASE WHEN o.value < b.lo THEN 'low' ELSE 'high' END AS side
FROM observations o JOIN (SELECT DISTINCT source, parameter, lo, hi FROM value_bounds) b USING (source, parameter)
WHERE o.value IS NOT NULL AND (o.value < b.lo OR o.value > b.hi)"""

_ARCHIVE_CLEAN = """SELECT source, station, parameter, ts, value, CASE WHEN warning = 'NaN' THEN NULL ELSE warning END AS warning
FROM archive"""

DISCARD_SEASON_SQL = (
    _ARCHIVE_CLEAN
    + " WHERE NOT (source = 'rain_gauge' AND parameter = 'Precipitation' AND month(ts) IN (12, 1, 2, 3))"
)

REGULAR_GRID_SQL = f"""
WITH iv AS (SELECT DISTINCT ON (source, station, parameter) source, station, parameter, interval_s FROM series_catalog),
span AS (
  SELECT a.source, a.station, a.parameter, CAST(coalesce(iv.interval_s, 600) AS BIGINT) AS step,
         CAST(floor(epoch(min(a.ts)) / coalesce(iv.interval_s, 600)) AS BIGINT) * CAST(coalesce(iv.interval_s, 600) AS BIGINT) AS g0,
         CAST(floor(epoch(max(a.ts)) / coalesce(iv.interval_s, 600)) AS BIGINT) * CAST(coalesce(iv.interval_s, 600) AS BIGINT) AS g1
  FROM archive a LEFT JOIN iv USING (source, station, parameter) GROUP BY a.source, a.station, a.parameter, iv.interval_s
),
grid AS (SELECT source, station, parameter, to_timestamp(unnest(generate_series(g0, g1, step))) AS ts FROM span),
a AS ({_ARCHIVE_CLEAN})
SELECT g.source, g.station, g.parameter, CAST(g.ts AS TIMESTAMP) AS ts, a.value, a.warning
FROM grid g LEFT JOIN a ON a.source = g.source AND a.station = g.station AND a.parameter = g.parameter
  AND a.ts = CAST(g.ts AS TIMESTAMP)"""

_NOTES = """n AS (SELECT * FROM field_notes WHERE action = '{action}' AND start_ts IS NOT NULL
            AND (end_ts IS NULL OR end_ts >= start_ts))"""
_APPLIES = (
    "n.station = a.station AND (n.parameter IS NULL OR n.parameter = a.parameter)"
    " AND n.start_ts <= a.ts AND (n.end_ts IS NULL OR a.ts < n.end_ts)"
)

MASK_RANGES_SQL = f"""
WITH {_NOTES.format(action='mask')}, a AS ({_ARCHIVE_CLEAN})
SELECT a.source, a.station, a.parameter, a.ts,
       CASE WHEN EXISTS (SELECT 1 FROM n WHERE {_APPLIES}) THEN NULL ELSE a.value END AS value, a.warning,
       EXISTS (SELECT 1 FROM n WHERE {_APPLIES}) AS masked
FROM a"""

FLAG_RANGES_SQL = f"""
WITH {_NOTES.format(action='flag')}, a AS ({_ARCHIVE_CLEAN}),
l AS (
  SELECT a.source, a.station, a.parameter, a.ts, lower(trim(a.warning)) AS lab FROM a
  UNION ALL
  SELECT a.source, a.station, a.parameter, a.ts, lower(trim(n.label)) FROM a JOIN n ON {_APPLIES}
),
agg AS (SELECT source, station, parameter, ts,
               nullif(array_to_string(list_sort(list_distinct(list(lab) FILTER (WHERE lab IS NOT NULL AND lab <> ''))), ';'), '') AS w
        FROM l GROUP BY ALL)
SELECT a.source, a.station, a.parameter, a.ts, a.value, agg.w AS warning
FROM a JOIN agg USING (source, station, parameter, ts)"""

VALUE_FREQUENCIES_SQL = """
SELECT *, CAST(row_number() OVER (PARTITION BY source, station, parameter ORDER BY count DESC, value) AS INT) AS rank
FROM (SELECT source, station, parameter, value, count(*) AS count FROM observations WHERE value IS NOT NULL GROUP BY ALL)"""

WARNING_SUMMARY_SQL = """
WITH l AS (
  SELECT lower(regexp_replace(trim(warning), '\\s+', ' ', 'g')) AS label, 'observations' AS origin, station FROM observations
  UNION ALL SELECT lower(regexp_replace(trim(warning), '\\s+', ' ', 'g')), 'archive', station FROM archive
  UNION ALL SELECT lower(regexp_replace(trim(label), '\\s+', ' ', 'g')), 'field_notes', station FROM field_notes
)
SELECT label, origin, count(*) AS rows, count(DISTINCT station) AS stations
FROM l WHERE label IS NOT NULL AND label <> '' AND label <> 'nan' GROUP BY ALL"""

ATTACH_BATCH_WARNINGS_SQL = """
WITH o AS (SELECT row_number() OVER () AS rid, * FROM observations),
l AS (
  SELECT rid, lower(trim(warning)) AS lab FROM o
  UNION ALL
  SELECT o.rid, lower(trim(n.label)) FROM o JOIN field_notes n
    ON n.action = 'warn' AND n.station = o.station AND n.batch_seq = o.batch_seq
   AND (n.parameter IS NULL OR n.parameter = o.parameter)
),
agg AS (SELECT rid, nullif(array_to_string(list_sort(list_distinct(list(lab) FILTER (WHERE lab IS NOT NULL AND lab <> ''))), ';'), '') AS w
        FROM l GROUP BY rid)
SELECT o.source, o.station, o.parameter, o.ts, o.value, agg.w AS warning, o.batch_seq, o.file, o.row_seq
FROM o JOIN agg USING (rid)"""

LATE_BATCHES_SQL = """
WITH r AS (SELECT * FROM observations WHERE ts IS NOT NULL),
b AS (SELECT source, station, parameter, batch_seq, min(ts) AS min_ts, max(ts) AS max_ts FROM r GROUP BY ALL),
p AS (SELECT b.*, (SELECT max(c.max_ts) FROM b c WHERE c.source = b.source AND c.station = b.station
                   AND c.parameter = b.parameter AND c.batch_seq < b.batch_seq) AS prior_max FROM b)
SELECT p.source, p.station, p.parameter, p.batch_seq, p.min_ts, p.max_ts, p.prior_max,
       (SELECT count(*) FROM r WHERE r.source = p.source AND r.station = p.station AND r.parameter = p.parameter
          AND r.batch_seq = p.batch_seq AND r.ts <= p.prior_max) AS late_rows
FROM p WHERE p.min_ts < p.prior_max"""

REPLAYED_ROWS_SQL = """
SELECT file, row_seq, parameter, batch_seq, count(*) AS copies
FROM observations GROUP BY source, station, parameter, ts, value, warning, batch_seq, file, row_seq HAVING count(*) > 1"""

STUCK_SENSOR_RUNS_SQL = """
WITH r AS (
  SELECT source, station, parameter, ts, value,
         lag(value) OVER (PARTITION BY source, station, parameter ORDER BY ts) AS pv
  FROM archive WHERE value IS NOT NULL
),
g AS (SELECT *, sum(CASE WHEN pv IS NULL OR pv <> value THEN 1 ELSE 0 END)
               OVER (PARTITION BY source, station, parameter ORDER BY ts) AS run FROM r)
SELECT source, station, parameter, min(ts) AS start_ts, max(ts) AS end_ts, min(value) AS value, count(*) AS length
FROM g GROUP BY source, station, parameter, run
HAVING count(*) >= 12 AND NOT (parameter = 'Precipitation' AND min(value) = 0)"""

SPIKE_DETECTION_SQL = """
WITH t AS (SELECT * FROM (VALUES ('Temperature', 5.0), ('wl', 0.05), ('temp', 2.0), ('ec', 100.0), ('VWC', 0.1),
                                  ('EC', 0.1), ('Temp', 5.0), ('water_temp', 5.0), ('logger_temp', 5.0),
                                  ('water_height', 50.0)) t(parameter, th)),
r AS (
  SELECT a.source, a.station, a.parameter, a.ts, a.value, t.th,
         lag(a.value) OVER w AS prev_value, lead(a.value) OVER w AS next_value
  FROM archive a JOIN t USING (parameter) WHERE a.value IS NOT NULL
  WINDOW w AS (PARTITION BY a.source, a.station, a.parameter ORDER BY a.ts)
)
SELECT source, station, parameter, ts, value, prev_value, next_value FROM r
WHERE prev_value IS NOT NULL AND next_value IS NOT NULL
  AND ((value - prev_value > th AND value - next_value > th) OR (prev_value - value > th AND next_value - value > th))"""

SAMPLING_INTERVAL_SQL = """
WITH f AS (SELECT DISTINCT source, station, parameter, file FROM observations),
t AS (SELECT DISTINCT source, station, parameter, file, epoch(ts) AS s FROM observations WHERE ts IS NOT NULL),
g AS (SELECT *, s - lag(s) OVER (PARTITION BY source, station, parameter, file ORDER BY s) AS gap FROM t),
m AS (SELECT source, station, parameter, file, CAST(quantile_disc(gap, 0.5) AS BIGINT) AS median_step FROM g GROUP BY ALL),
i AS (SELECT m.source, m.station, m.parameter, m.file, m.median_step,
             count(g.gap) FILTER (WHERE g.gap <> m.median_step) AS irregular
      FROM m JOIN g USING (source, station, parameter, file) GROUP BY ALL)
SELECT f.source, f.station, f.parameter, f.file, i.median_step, CAST(coalesce(i.irregular, 0) AS BIGINT) AS irregular
FROM f LEFT JOIN i USING (source, station, parameter, file)"""

CLOCK_ERRORS_SQL = """
WITH r AS (SELECT DISTINCT file, row_seq, parameter, ts FROM observations),
p AS (SELECT *, lag(ts) OVER (PARTITION BY file, parameter ORDER BY row_seq) AS prev FROM r)
SELECT file, row_seq, parameter, ts,
       CASE WHEN ts < TIMESTAMP '2019-01-01' OR ts >= TIMESTAMP '2023-01-01' THEN 'outside_span' ELSE 'backwards' END AS reason
FROM p WHERE ts IS NOT NULL AND (ts < TIMESTAMP '2019-01-01' OR ts >= TIMESTAMP '2023-01-01' OR ts < prev)"""

STATION_HEALTH_SQL = """
WITH ref AS (SELECT max(ts) AS t FROM observations WHERE ts IS NOT NULL),
last AS (SELECT station, max(ts) AS last_ts FROM (
           SELECT station, ts FROM archive WHERE ts IS NOT NULL AND value IS NOT NULL
           UNION ALL SELECT station, ts FROM observations WHERE ts IS NOT NULL AND value IS NOT NULL) GROUP BY ALL),
nul AS (SELECT station, count(*) FILTER (WHERE value IS NULL) / count(*) AS null_share
        FROM observations WHERE ts IS NOT NULL GROUP BY ALL),
op AS (SELECT station, count(*) AS open_notes FROM field_notes WHERE action IN ('mask', 'flag') AND end_ts IS NULL GROUP BY ALL)
SELECT s.station, last.last_ts, CAST(floor((epoch((SELECT t FROM ref)) - epoch(last.last_ts)) / 86400) AS BIGINT) AS silent_days,
       nul.null_share, CAST(coalesce(op.open_notes, 0) AS BIGINT) AS open_notes
FROM (SELECT DISTINCT station FROM series_catalog) s
LEFT JOIN last USING (station) LEFT JOIN nul USING (station) LEFT JOIN op USING (station)"""

WIDE_EXPORT_SQL = """
WITH p AS (SELECT * FROM (VALUES ('rain_gauge', 'Temperature', 1), ('rain_gauge', 'Precipitation', 2),
   ('pressure', 'wl', 1), ('pressure', 'temp', 2), ('pressure', 'ec', 3), ('soil', 'VWC', 1), ('soil', 'EC', 2),
   ('soil', 'Temp', 3), ('level', 'water_temp', 1), ('level', 'logger_temp', 2), ('level', 'water_height', 3)) t(source, parameter, pos))
SELECT a.source, a.station, a.ts, max(a.value) FILTER (WHERE p.pos = 1) AS p1, max(a.value) FILTER (WHERE p.pos = 2) AS p2,
       max(a.value) FILTER (WHERE p.pos = 3) AS p3
FROM archive a LEFT JOIN p USING (source, parameter) GROUP BY 1, 2, 3"""

PUBLISH_CLEAN_SERIES_SQL = (
    "WITH"
    + ARRIVALS_SQL.format(observations="observations")
    + ","
    + RESOLVED_SQL
    + f""",
b AS (
  SELECT r.source, r.station, r.parameter, r.ts,
         CASE WHEN v.lo IS NOT NULL AND (r.value < v.lo OR r.value > v.hi) THEN NULL ELSE r.value END AS value, r.warning
  FROM resolved r LEFT JOIN (SELECT DISTINCT source, parameter, lo, hi FROM value_bounds) v USING (source, parameter)
),
a AS (
  SELECT * FROM b
  WHERE NOT (source = 'rain_gauge' AND parameter = 'Precipitation' AND month(ts) IN (12, 1, 2, 3))
    AND NOT (source IN ('rain_gauge', 'level') AND value IS NULL)
),
{_NOTES.format(action='mask').replace('n AS', 'nm AS')},
{_NOTES.format(action='flag').replace('n AS', 'nf AS')},
m AS (
  SELECT a.source, a.station, a.parameter, a.ts, a.warning,
         EXISTS (SELECT 1 FROM nm n WHERE {_APPLIES}) AS masked, a.value
  FROM a
),
l AS (
  SELECT source, station, parameter, ts, lower(trim(warning)) AS lab FROM m
  UNION ALL
  SELECT a.source, a.station, a.parameter, a.ts, lower(trim(n.label)) FROM m a JOIN nf n ON {_APPLIES}
),
agg AS (SELECT source, station, parameter, ts,
               nullif(array_to_string(list_sort(list_distinct(list(lab) FILTER (WHERE lab IS NOT NULL AND lab <> ''))), ';'), '') AS w
        FROM l GROUP BY ALL)
SELECT m.source, m.station, m.parameter, m.ts, CASE WHEN m.masked THEN NULL ELSE m.value END AS value, agg.w AS warning, m.masked
FROM m JOIN agg USING (source, station, parameter, ts)"""
)

DOUBLE_MASS_CURVE_SQL = f"""
WITH d AS (SELECT station, CAST(ts AS DATE) AS day, sum(value) AS total {_RAIN} GROUP BY ALL),
g AS (SELECT DISTINCT station, network FROM series_catalog WHERE source = 'rain_gauge'),
dn AS (SELECT d.*, g.network FROM d JOIN g USING (station)),
m AS (SELECT network, day, avg(total) AS network_mean, count(*) AS gauges FROM dn GROUP BY ALL),
j AS (SELECT dn.network, dn.station, dn.day, dn.total, m.network_mean, m.gauges FROM dn JOIN m USING (network, day))
SELECT network, station, day, total, network_mean, gauges,
       sum(total) OVER w AS cum_station, sum(network_mean) OVER w AS cum_network,
       sum(total) OVER w / nullif(sum(network_mean) OVER w, 0) AS ratio
FROM j WINDOW w AS (PARTITION BY station ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""
