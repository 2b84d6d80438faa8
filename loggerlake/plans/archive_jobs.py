"""Archive jobs: merging the ingest log into the archive and auditing merges.

Each job takes ``(spark, root)``, where ``root`` holds the input tables, and
returns a lazy DataFrame. The ``*_SQL`` constants state the same results in
plain SQL over the tables registered as views under their names; the tests
compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlake.operators import merge as M
from loggerlake.schema import ARCHIVE_COLUMNS, KEY
from loggerlake.session import ensure_rdd_checkpoint_dir, new_job_folder
from loggerlake.sources import archive_store as S
from loggerlake.sources import tables as T


def _arrivals(spark: SparkSession, root: str, obs: DataFrame | None = None, with_archive: bool = True) -> DataFrame:
    obs_rows = T.observations_as_arrivals(obs if obs is not None else T.observations(spark, root))
    if not with_archive:
        return obs_rows
    return T.archive_as_arrivals(T.archive(spark, root)).unionByName(obs_rows)


def merge_observations(spark: SparkSession, root: str, piece: str | None = None) -> DataFrame:
    """The archive after merging the whole ingest log into it.

    One aggregation on (series, ts) resolves every field trip at once under
    each source's duplicate rule; null winners of rain gauges and level
    loggers are hidden. ``piece`` is that of :func:`resolve_duplicates`.
    """
    return M.resolve_duplicates(_arrivals(spark, root), piece=piece).select(*ARCHIVE_COLUMNS, *([piece] if piece else []))


def merge_observations_stored(spark: SparkSession, root: str) -> DataFrame:
    """The stored form of the merge: null winners and arrival columns kept.

    Keeping them lets a later incremental merge continue in arrival order,
    so replaying an old batch can never revive a deleted reading.
    """
    return M.resolve_duplicates(_arrivals(spark, root), keep_null_winners=True)


def rebuild_archive_from_log(spark: SparkSession, root: str) -> DataFrame:
    """Every series rebuilt from the ingest log alone, without a prior archive."""
    return M.resolve_duplicates(_arrivals(spark, root, with_archive=False)).select(*ARCHIVE_COLUMNS)


def latest_batch(obs: DataFrame) -> DataFrame:
    """Observations of the newest field trip (largest batch_seq)."""
    newest = obs.select(F.max("batch_seq")).scalar()
    return obs.where(F.col("batch_seq") == newest)


def touched_series_months(rows: DataFrame) -> DataFrame:
    """Distinct (series, month) pairs that rows fall into."""
    return rows.select(*KEY, F.date_trunc("month", "ts").alias("_month")).distinct()


def upsert_archive_partitions(spark: SparkSession, root: str) -> DataFrame:
    """The full archive after upserting only the newest trip.

    Only archive rows of the series and months the trip touches are merged;
    every other archive row passes through unchanged. The touched set has at
    most one row per series and calendar month of one trip.
    """
    batch = T.observations_as_arrivals(latest_batch(T.observations(spark, root)))
    arch = T.archive_as_arrivals(T.archive(spark, root)).withColumn("_month", F.date_trunc("month", "ts"))
    touched = touched_series_months(batch)
    inside = arch.join(touched, [*KEY, "_month"], "left_semi").drop("_month")
    outside = arch.join(touched, [*KEY, "_month"], "left_anti").drop("_month")
    merged = M.resolve_duplicates(inside.unionByName(batch)).select(*ARCHIVE_COLUMNS)
    return outside.select(*ARCHIVE_COLUMNS).unionByName(merged)


def median_batch(obs: DataFrame):
    """The median distinct batch_seq (the lower one of two middles), as a scalar column."""
    distinct = obs.select("batch_seq").distinct()
    return distinct.select(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_seq)")).scalar()


def archive_as_of_batch(spark: SparkSession, root: str, batch_seq: int | None = None) -> DataFrame:
    """Time travel: the merged archive as it stood after trip ``batch_seq``.

    Without a trip given, the median distinct trip is used.
    """
    obs = T.observations(spark, root)
    cutoff = F.lit(batch_seq) if batch_seq is not None else median_batch(obs)
    return M.resolve_duplicates(_arrivals(spark, root, obs.where(F.col("batch_seq") <= cutoff))).select(
        *ARCHIVE_COLUMNS
    )


def archive_changes(spark: SparkSession, root: str) -> DataFrame:
    """Change data capture: what merging the ingest log inserts, updates or deletes."""
    return M.archive_changes(_arrivals(spark, root))


def count_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Surplus rows per series and trip when each trip meets the archive."""
    return M.count_duplicates(T.observations(spark, root), T.archive(spark, root))


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Series times where overlapping downloads disagree on the value."""
    return M.conflicting_duplicates(_arrivals(spark, root))


def latest_reading(spark: SparkSession, root: str) -> DataFrame:
    """The most recent non-null reading of each series across archive and log."""
    return M.latest_reading(_arrivals(spark, root))


# ---------------------------------------------------------------------------
# Stored archive


def merge_observations_to(spark: SparkSession, root: str, archive_path: str) -> DataFrame:
    """Merge the whole log into the archive and store it partitioned by source and month.

    The stored form keeps null winners and arrival columns (see
    :mod:`loggerlake.sources.archive_store`); the returned reader hides the
    null winners of sources that delete them.
    """
    S.write_archive(merge_observations_stored(spark, root), archive_path, touched_only=False)
    return S.read_archive(spark, archive_path)


def store_merged_archive(spark: SparkSession, root: str) -> DataFrame:
    """Merge the whole log into the archive as a new stored table in the shared job folder, and read it back."""
    return merge_observations_to(spark, root, new_job_folder(spark, "merged-archive")).select(*ARCHIVE_COLUMNS)


def store_archive_table(spark: SparkSession, root: str, archive_path: str) -> DataFrame:
    """Store the given archive table as it is (all rows are batch 0)."""
    S.write_archive(T.archive_as_arrivals(T.archive(spark, root)), archive_path, touched_only=False)
    return S.read_archive(spark, archive_path)


def upsert_rows_to(spark: SparkSession, rows: DataFrame, archive_path: str) -> DataFrame:
    """Merge arrival-shaped ``rows`` into a stored archive, rewriting only the partitions they touch.

    Only the touched (source, month) partitions are read back (partition
    pruning on the partition columns), merged with the rows under each
    source's rule, and written with dynamic partition overwrite; files of
    every other partition stay as they are. The touched set has at most one
    row per source and calendar month, so it is broadcast.
    """
    touched = rows.select("source", F.date_format("ts", "yyyy-MM").alias("month")).distinct()
    stored = spark.read.parquet(archive_path)
    inside = S.rows_in_partitions(stored, touched).drop("month")
    merged = M.resolve_duplicates(
        inside.select(*ARCHIVE_COLUMNS, "batch_seq", "file", "row_seq").unionByName(rows), keep_null_winners=True
    )
    # The merged rows are materialised before the overwrite replaces the partitions they were read from.
    ensure_rdd_checkpoint_dir(spark)
    S.write_archive(merged.checkpoint(), archive_path, touched_only=True)
    return S.read_archive(spark, archive_path)


def upsert_latest_batch_to(spark: SparkSession, root: str, archive_path: str) -> DataFrame:
    """Merge the newest trip of the log into a stored archive (touched partitions only)."""
    batch = T.observations_as_arrivals(latest_batch(T.observations(spark, root)))
    return upsert_rows_to(spark, batch, archive_path)


def store_upserted_archive(spark: SparkSession, root: str) -> DataFrame:
    """Store the archive in the shared job folder, upsert the newest trip's partitions there, and read it back.

    Null readings are hidden only in the series and months that the trip
    touches; elsewhere the archive's rows are returned as they were.
    """
    path = new_job_folder(spark, "upserted-archive")
    store_archive_table(spark, root, path)
    readings = upsert_latest_batch_to(spark, root, path).select(*ARCHIVE_COLUMNS)
    touched = touched_series_months(T.observations_as_arrivals(latest_batch(T.observations(spark, root))))
    nulls = S.read_archive(spark, path, hide_null_winners=False).where(M.drop_after_flag() & F.col("value").isNull())
    untouched = nulls.withColumn("_month", F.date_trunc("month", "ts")).join(touched, [*KEY, "_month"], "left_anti")
    return readings.unionByName(untouched.select(*ARCHIVE_COLUMNS))


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect, tables as views under their names)

ARRIVALS_SQL = """
arrivals AS (
  SELECT source, station, parameter, ts, value,
         CASE WHEN warning = 'NaN' THEN NULL ELSE warning END AS warning,
         CAST(0 AS BIGINT) AS batch_seq, '' AS file, CAST(0 AS BIGINT) AS row_seq
  FROM archive
  UNION ALL
  SELECT source, station, parameter, ts, value,
         CASE WHEN warning = 'NaN' THEN NULL ELSE warning END AS warning,
         batch_seq, file, row_seq
  FROM {observations} WHERE ts IS NOT NULL
)"""

RESOLVED_SQL = """
eligible AS (
  SELECT * FROM arrivals WHERE NOT (source = 'level' AND batch_seq > 0 AND value IS NULL)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY source, station, parameter, ts
    ORDER BY CASE WHEN source = 'soil' THEN batch_seq END ASC,
             CASE WHEN source = 'soil' THEN file END ASC,
             CASE WHEN source = 'soil' THEN row_seq END ASC,
             batch_seq DESC, file DESC, row_seq DESC) AS rn
  FROM eligible
),
resolved AS (
  SELECT source, station, parameter, ts, value, warning FROM ranked
  WHERE rn = 1 AND NOT (source IN ('rain_gauge', 'level') AND value IS NULL)
)"""

MERGED_ARCHIVE_SQL = (
    "WITH" + ARRIVALS_SQL.format(observations="observations") + "," + RESOLVED_SQL + "\nSELECT * FROM resolved"
)

REBUILT_ARCHIVE_SQL = (
    "WITH"
    + ARRIVALS_SQL.format(observations="observations").replace(
        "FROM archive\n  UNION ALL", "FROM archive WHERE FALSE\n  UNION ALL"
    )
    + ","
    + RESOLVED_SQL
    + "\nSELECT * FROM resolved"
)

ARCHIVE_AS_OF_MEDIAN_BATCH_SQL = (
    "WITH cutoff AS (SELECT quantile_disc(batch_seq, 0.5) AS b FROM (SELECT DISTINCT batch_seq FROM observations)),"
    " obs_upto AS (SELECT * FROM observations WHERE batch_seq <= (SELECT b FROM cutoff)),"
    + ARRIVALS_SQL.format(observations="obs_upto")
    + ","
    + RESOLVED_SQL
    + "\nSELECT * FROM resolved"
)

UPSERTED_ARCHIVE_SQL = (
    "WITH newest AS (SELECT * FROM observations WHERE batch_seq = (SELECT max(batch_seq) FROM observations)),"
    " touched AS (SELECT DISTINCT source, station, parameter, date_trunc('month', ts) AS m FROM newest WHERE ts IS NOT NULL),"
    " inside AS (SELECT a.* FROM archive a WHERE EXISTS (SELECT 1 FROM touched t"
    "   WHERE t.source = a.source AND t.station = a.station AND t.parameter = a.parameter"
    "   AND t.m = date_trunc('month', a.ts))),"
    + ARRIVALS_SQL.format(observations="newest").replace("FROM archive\n", "FROM inside\n")
    + ","
    + RESOLVED_SQL
    + """
SELECT * FROM resolved
UNION ALL
SELECT source, station, parameter, ts, value, CASE WHEN warning = 'NaN' THEN NULL ELSE warning END
FROM archive a WHERE NOT EXISTS (SELECT 1 FROM touched t
  WHERE t.source = a.source AND t.station = a.station AND t.parameter = a.parameter
    AND t.m = date_trunc('month', a.ts))"""
)

ARCHIVE_CHANGES_SQL = (
    "WITH"
    + ARRIVALS_SQL.format(observations="observations")
    + ","
    + RESOLVED_SQL
    + """,
before AS (
  SELECT source, station, parameter, ts, value,
         CASE WHEN warning = 'NaN' THEN NULL ELSE warning END AS warning
  FROM archive WHERE NOT (source IN ('rain_gauge', 'level') AND value IS NULL)
),
joined AS (
  SELECT coalesce(b.source, r.source) AS source, coalesce(b.station, r.station) AS station,
         coalesce(b.parameter, r.parameter) AS parameter, coalesce(b.ts, r.ts) AS ts,
         b.ts IS NOT NULL AS had, r.ts IS NOT NULL AS has,
         b.value AS old_value, r.value AS new_value, b.warning AS old_warning, r.warning AS new_warning
  FROM before b FULL OUTER JOIN resolved r
    ON b.source = r.source AND b.station = r.station AND b.parameter = r.parameter AND b.ts = r.ts
)
SELECT source, station, parameter, ts,
       CASE WHEN had AND NOT has THEN 'delete' WHEN has AND NOT had THEN 'insert' ELSE 'update' END AS change,
       old_value, new_value, old_warning, new_warning
FROM joined
WHERE NOT (had AND has) OR old_value IS DISTINCT FROM new_value OR old_warning IS DISTINCT FROM new_warning"""
)

COUNT_DUPLICATES_SQL = """
WITH batch AS (
  SELECT source, station, parameter, batch_seq, ts, count(*) AS n
  FROM observations WHERE ts IS NOT NULL
  GROUP BY ALL
),
arch AS (SELECT DISTINCT source, station, parameter, ts FROM archive),
counted AS (
  SELECT b.source, b.station, b.parameter, b.batch_seq,
         sum(b.n - 1 + CASE WHEN a.ts IS NULL THEN 0 ELSE 1 END) AS d
  FROM batch b LEFT JOIN arch a
    ON a.source = b.source AND a.station = b.station AND a.parameter = b.parameter AND a.ts = b.ts
  GROUP BY ALL
)
SELECT g.source, g.station, g.parameter, g.batch_seq, CAST(coalesce(c.d, 0) AS BIGINT) AS duplicates
FROM (SELECT DISTINCT source, station, parameter, batch_seq FROM observations) g
LEFT JOIN counted c USING (source, station, parameter, batch_seq)
"""

CONFLICTING_DUPLICATES_SQL = (
    "WITH"
    + ARRIVALS_SQL.format(observations="observations")
    + """
SELECT source, station, parameter, ts, count(*) AS n_rows, count(DISTINCT value) AS n_values,
       min(value) AS min_value, max(value) AS max_value,
       list_sort(list_distinct(list(batch_seq))) AS batches
FROM arrivals GROUP BY ALL HAVING count(DISTINCT value) >= 2"""
)

LATEST_READING_SQL = (
    "WITH"
    + ARRIVALS_SQL.format(observations="observations")
    + """,
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY source, station, parameter
                               ORDER BY ts DESC, batch_seq DESC, file DESC, row_seq DESC) AS rn
  FROM arrivals WHERE value IS NOT NULL
)
SELECT source, station, parameter, ts, value FROM ranked WHERE rn = 1"""
)
