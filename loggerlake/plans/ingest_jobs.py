"""Ingest jobs: trip folders of raw logger exports merged into the archive.

Each ``ingest_*`` job lists and matches the export files, parses every
file of its logger kind in one pass, rejects bad files whole, and merges
the accepted rows with the archive under the source's duplicate rule. All
trips are merged at once: under every rule the winner is the first or last
eligible row in arrival order, so one pass equals the monthly runs done one
after another.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlake.functions.names import folder_batch_seq, folder_network
from loggerlake.functions.parsing import (
    CUMULATIVE_FORMATS,
    PLAIN_NUMBER,
    RAIN_FORMATS,
    first_parsed,
    format_index,
    plain_number,
)
from loggerlake.operators import counters as C
from loggerlake.operators import merge as M
from loggerlake.operators.quality import attach_batch_warnings
from loggerlake.plans.archive_jobs import RESOLVED_SQL
from loggerlake.schema import ARCHIVE_COLUMNS, SOURCE_PARAMETERS
from loggerlake.session import ensure_rdd_checkpoint_dir, new_job_folder
from loggerlake.sources import archive_store as S
from loggerlake.sources import exports as X
from loggerlake.sources import tables as T
from loggerlake.sources import workbooks as W


class Inputs:
    """The tables an ingest reads, loaded lazily from ``root``; only exports of ``kinds`` are parsed.

    ``listed`` limits the listing of exports, for an ingest of some trips only.
    """

    def __init__(self, spark: SparkSession, root: str, kinds: Sequence[str] = X.KINDS, listed: Column | None = None):
        self.spark, self.root, self.kinds, self.listed = spark, root, kinds, listed

    def table(self, name: str) -> DataFrame:
        found = T.read_table(self.spark, self.root, name)
        return found.where(self.listed) if name == "export_files" and self.listed is not None else found

    @cached_property
    def matched(self) -> DataFrame:
        """The listing matched to stations, computed once per job.

        It has one row per listed file and feeds every dialect's branch, so
        it is checkpointed (to the shared checkpoint folder) instead of being
        derived again in each branch.
        """
        ensure_rdd_checkpoint_dir(self.spark)
        files = X.discover_files(self.table("export_files"), self.table("series_catalog"), self.table("station_aliases"))
        return files.checkpoint()

    @cached_property
    def lines(self) -> DataFrame:
        return X.clean_lines(self.table("export_lines"))

    @cached_property
    def parsed(self) -> DataFrame:
        """The parsed lines, written once: files are judged by them before their rows are merged."""
        folder = new_job_folder(self.spark, "parsed-exports")
        X.parse_exports(self.lines, self.matched, self.kinds).write.parquet(folder)
        return self.spark.read.parquet(folder)


def rain_rows(inp: Inputs) -> DataFrame:
    """Accepted rain gauge rows, tip-rescaled and with trip warnings attached."""
    wide = X.rows_of(X.RAIN, inp.parsed)
    accepted_files = wide.where(F.col("header_ok"))
    all_rows = X.to_long(accepted_files, "rain_gauge", SOURCE_PARAMETERS["rain_gauge"])
    factors = X.tip_factors(all_rows)
    rows = X.rescale_tips(all_rows.where(F.col("ts").isNotNull()), factors)
    return attach_batch_warnings(rows, inp.table("field_notes"))


def pressure_rows(inp: Inputs) -> DataFrame:
    """Accepted pressure rows: files with a malformed time rejected, marker rows dropped."""
    # Times are judged on every line (marker lines included) before marker lines are dropped.
    parsed = X.pressure_rows(inp.parsed, inp.table("series_catalog"))
    marker = F.coalesce(F.get("raw_cells", 0) == F.lit(X.NO_READING), F.lit(False))
    ok = X.accept_files(parsed, strict_time=True).where(F.col("parameter").isNotNull() & ~marker)
    return ok.select(
        F.lit("pressure").alias("source"),
        "station",
        "parameter",
        "ts",
        "value",
        F.lit(None).cast("string").alias("warning"),
        F.col("batch_seq").cast("bigint").alias("batch_seq"),
        F.col("path").alias("file"),
        F.col("line_no").cast("bigint").alias("row_seq"),
    )


def soil_rows(inp: Inputs) -> DataFrame:
    """Accepted soil rows: bad headers and malformed times reject the file."""
    ok = X.accept_files(X.rows_of(X.SOIL, inp.parsed), strict_time=True)
    return X.to_long(ok, "soil", SOURCE_PARAMETERS["soil"])


def level_rows(inp: Inputs) -> DataFrame:
    """Accepted water level rows from CSV exports."""
    ok = X.accept_files(X.rows_of(X.LEVEL, inp.parsed), strict_time=True)
    return X.to_long(ok, "level", X.LEVEL_PARAMETERS)


def merge_with_archive(
    inp: Inputs, rows: DataFrame, sources: Sequence[str] | None = None, keep_null_winners: bool = False
) -> DataFrame:
    """``rows`` merged with the archive of ``sources`` (all, if not given) under each source's rule."""
    arch = T.archive(inp.spark, inp.root)
    if sources is not None:
        arch = arch.where(F.col("source").isin(sources))
    merged = M.resolve_duplicates(T.archive_as_arrivals(arch).unionByName(rows), keep_null_winners=keep_null_winners)
    return merged if keep_null_winners else merged.select(*ARCHIVE_COLUMNS)


def store_ingest(inp: Inputs, rows: DataFrame, sources: Sequence[str] | None = None) -> DataFrame:
    """Merge ``rows`` with the archive in a new folder under the shared checkpoint folder, and read the result.

    The folder holds the merged ``archive``, partitioned by source and month,
    and the ``report`` on every expected export, rejected ones included.
    """
    folder = new_job_folder(inp.spark, "ingest")
    file_report(inp).write.parquet(f"{folder}/report")
    S.write_archive(merge_with_archive(inp, rows, sources, keep_null_winners=True), f"{folder}/archive", touched_only=False)
    return S.read_archive(inp.spark, f"{folder}/archive").select(*ARCHIVE_COLUMNS)


def ingest_rain_gauge(spark: SparkSession, root: str) -> DataFrame:
    """Rain gauge exports of every trip merged into the rain gauge archive."""
    inp = Inputs(spark, root, ["rain"])
    return store_ingest(inp, rain_rows(inp), ["rain_gauge"])


def ingest_pressure(spark: SparkSession, root: str) -> DataFrame:
    """Pressure channel files merged into the pressure archive."""
    inp = Inputs(spark, root, ["pressure"])
    return store_ingest(inp, pressure_rows(inp), ["pressure"])


def ingest_soil(spark: SparkSession, root: str) -> DataFrame:
    """Soil tables merged into the soil archive; the archive wins."""
    inp = Inputs(spark, root, ["soil"])
    return store_ingest(inp, soil_rows(inp), ["soil"])


def ingest_level(spark: SparkSession, root: str) -> DataFrame:
    """Water level CSV exports merged into the level archive, dry readings dropped."""
    inp = Inputs(spark, root, ["level"])
    return store_ingest(inp, level_rows(inp), ["level"])


def all_source_rows(inp: Inputs) -> DataFrame:
    """Accepted rows of all four logger kinds."""
    return rain_rows(inp).unionByName(pressure_rows(inp)).unionByName(soil_rows(inp)).unionByName(level_rows(inp))


def ingest_all_sources(spark: SparkSession, root: str) -> DataFrame:
    """All four logger kinds of every trip merged with the whole archive in one pass."""
    inp = Inputs(spark, root)
    return store_ingest(inp, all_source_rows(inp))


def ingest_all_sources_to(spark: SparkSession, root: str, archive_path: str) -> DataFrame:
    """Ingest every trip folder into a stored archive, rewriting only the partitions touched.

    A missing stored archive is first created from the archive table.
    """
    from loggerlake.plans.archive_jobs import store_archive_table, upsert_rows_to

    if not _exists(spark, archive_path):
        store_archive_table(spark, root, archive_path)
    return upsert_rows_to(spark, all_source_rows(Inputs(spark, root)), archive_path)


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def discover_files(spark: SparkSession, root: str) -> DataFrame:
    """Every listed file with its station, logger kind, channel and trip."""
    return Inputs(spark, root).matched.select("path", "station", "kind", "channel", "batch_seq")


def first_file(spark: SparkSession, root: str) -> DataFrame:
    """The first matching export per trip, station, kind and channel."""
    return X.first_file(Inputs(spark, root).matched)


# ---------------------------------------------------------------------------
# Reports and audits


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """One status row per expected export of every logger kind."""
    return file_report(Inputs(spark, root))


def file_report(inp: Inputs) -> DataFrame:
    """One status row per file that matches an expected export, and one for each export without a file.

    Expected files are every catalogue station of a network (the shared
    spring excluded) times the network's trip folders, and once per channel
    for pressure stations. The header line alone tells whether a file's header
    is good, so a file without data rows is judged too; times are judged by
    per-file aggregates of the same parse the ingest runs. A bad file is
    reported and excluded while the others go on. Only the logger kinds that
    ``inp`` parses are expected.
    """
    cat = inp.table("series_catalog")
    matched = inp.matched
    kind_of = F.when(F.col("source") == "rain_gauge", "rain").otherwise(F.col("source"))
    stations = (
        cat.where(F.col("network") != "shared")
        .select("station", "network", kind_of.alias("kind"), F.when(F.col("source") == "pressure", F.col("channel")).alias("channel"))
        .where(F.col("kind").isin(list(inp.kinds)))
        .distinct()
    )
    folders = inp.table("export_files").select("folder", folder_network("folder").alias("network")).distinct()
    expected = stations.join(folders, "network")

    parsable = matched.where(F.col("kind").isin("rain", "soil", "pressure") | ((F.col("kind") == "level") & (F.col("ext") == "csv")))
    chosen = parsable.select("folder", "station", "kind", "channel", "path")
    headers = X.header_verdicts(inp.lines, matched)

    bad_time = F.col("ts").isNull() & F.coalesce(F.trim("t_text") != "", F.lit(False))
    per_file = inp.parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(bad_time).alias("_bad_times"),
        F.count_if(F.col("ts").isNull()).alias("_null_times"),
        F.count_distinct("ts").alias("_distinct_ts"),
    )
    rain_wide = X.rows_of(X.RAIN, inp.parsed)
    rain_long = X.to_long(rain_wide.where(F.col("header_ok")), "rain_gauge", SOURCE_PARAMETERS["rain_gauge"])
    factors = X.tip_factors(rain_long).select(F.col("file").alias("path"), "factor")

    on = [
        expected.folder == chosen.folder,
        expected.station == chosen.station,
        expected.kind == chosen.kind,
        expected.channel.eqNullSafe(chosen.channel),
    ]
    rep = expected.join(chosen, on, "left").select(expected["*"], chosen["path"])
    rep = rep.join(per_file, "path", "left").join(factors, "path", "left").join(headers, "path", "left")
    header_ok = F.coalesce(F.col("header_ok"), F.col("kind") == "pressure")
    counted = {name: F.coalesce(name, F.lit(0)) for name in ("_lines", "_bad_times", "_null_times", "_distinct_ts")}
    rep = rep.withColumns(counted)
    status = (
        F.when(F.col("path").isNull(), F.lit("missing"))
        .when(~header_ok, F.lit("bad_header"))
        .when((F.col("kind") != "rain") & (F.col("_bad_times") > 0), F.lit("bad_timestamp"))
        .otherwise(F.lit("ok"))
    )
    rep = rep.withColumn("status", status)
    ok = F.col("status") == "ok"
    is_rain = F.col("kind") == "rain"
    return rep.select(
        "folder",
        "station",
        "channel",
        "path",
        "status",
        F.when(ok, F.col("_lines")).otherwise(F.lit(0)).cast("bigint").alias("rows"),
        F.when(ok & is_rain, F.col("_null_times")).otherwise(F.lit(0)).cast("bigint").alias("dropped_times"),
        F.when(ok, F.col("_lines") - F.col("_distinct_ts")).otherwise(F.lit(0)).cast("bigint").alias("duplicates"),
        F.when(is_rain, F.when(ok, F.coalesce(F.col("factor"), F.lit(1.0))).otherwise(F.lit(1.0))).alias("factor"),
    )


def timestamp_format_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per rain export, how many data rows each time format parses and how many fail; exports without data rows count 0."""
    inp = Inputs(spark, root)
    csv = inp.table("export_files").where(F.lower(F.col("file_name")).endswith(".csv")).select("path")
    lines = inp.lines.join(csv, "path")
    rain_paths = lines.where((F.col("line_no") == 2) & F.col("line").contains("Niederschlag")).select("path").distinct()
    is_data = (F.col("line_no") >= 3) & (F.trim("line") != "")
    fmt = format_index(F.get(X.csv_cells("line"), 1), RAIN_FORMATS)
    return lines.join(rain_paths, "path").groupBy("path").agg(
        F.count_if(is_data).cast("bigint").alias("rows"),
        F.count_if(is_data & (fmt == 1)).cast("bigint").alias("fmt1"),
        F.count_if(is_data & (fmt == 2)).cast("bigint").alias("fmt2"),
        F.count_if(is_data & (fmt == 3)).cast("bigint").alias("fmt3"),
        F.count_if(is_data & fmt.isNull()).cast("bigint").alias("unparsed"),
    )


def value_token_audit(spark: SparkSession, root: str) -> DataFrame:
    """Non-numeric tokens in the measurement cells of raw exports, per logger kind."""
    cells = Inputs(spark, root).parsed.where("header_ok").select("kind", "path", "raw_cells")
    tok = F.regexp_replace(F.trim(F.coalesce(F.col("cell"), F.lit(""))), r'^[\s"]+|[\s"]+$', "")
    exploded = cells.select("kind", "path", F.explode("raw_cells").alias("cell")).withColumn("token", tok)
    bad = exploded.where(~F.col("token").rlike(PLAIN_NUMBER))
    return bad.groupBy("kind", "token").agg(
        F.count(F.lit(1)).alias("cells"), F.count_distinct("path").cast("bigint").alias("files")
    )


def tip_scale_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per rain export in the log, the runner-up precipitation value and the tip factor."""
    return X.tip_factors(T.observations(spark, root))


def cumulative_to_interval(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute rain totals with temperature from the typed counter log."""
    return C.cumulative_to_interval(T.read_table(spark, root, "counter_log"))


def counter_resets(spark: SparkSession, root: str) -> DataFrame:
    """Counter resets per cumulative export file."""
    return C.counter_resets(T.read_table(spark, root, "counter_log"))


def cumulative_headers(lines: DataFrame) -> DataFrame:
    """Column positions of cumulative exports with a usable header: each column once, the time column by its exact name."""
    hdr = X.header_cells(lines, 2)
    pos = hdr.select("path", "cells", *X.substring_positions(F.col("cells"), X.CUMULATIVE_COLUMNS))
    exact = F.filter("cells", lambda c: c == X.CUMULATIVE_TIME_HEADER)
    good = pos.where(F.col("header_ok") & (F.size(exact) == 1))
    return good.withColumn("_i_ts", F.array_position("cells", X.CUMULATIVE_TIME_HEADER) - 1).drop("cells")


def cumulative_rows(inp: Inputs) -> DataFrame:
    """Typed rows of raw ``_Cumulated.csv`` exports (files without a usable header skipped)."""
    files = inp.table("export_files").where(F.col("file_name").rlike(r"_Cumulated\.csv$")).select("path")
    lines = inp.lines.join(files, "path")
    data = X.data_lines(lines, 3).withColumn("cells", X.csv_cells("line")).join(cumulative_headers(lines), "path")
    return data.select(
        "path",
        "line_no",
        first_parsed(F.get("cells", F.col("_i_ts")), CUMULATIVE_FORMATS).alias("ts"),
        plain_number(F.get("cells", F.col("_i_Precipitation"))).alias("counter"),
        plain_number(F.get("cells", F.col("_i_Temperature"))).alias("temperature"),
    )


def converted_exports(inp: Inputs) -> DataFrame:
    """Five-minute totals of every raw cumulative export; ``line_no`` is the line that gave the temperature."""
    filled = C.fill_and_delta(cumulative_rows(inp), "path", "line_no")
    return C.to_intervals(filled, "path", [], order="line_no")


def convert_cumulative_exports(spark: SparkSession, root: str) -> DataFrame:
    """Convert raw cumulative rain exports to five-minute totals, written as one rain gauge export per file."""
    return convert_cumulative_exports_to(spark, root, f"{new_job_folder(spark, 'converted-exports')}/files")


def convert_cumulative_exports_to(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Convert and write one rain gauge export per cumulative export into the new folder ``out_path``."""
    ensure_rdd_checkpoint_dir(spark)
    df = converted_exports(Inputs(spark, root)).select("path", "ts", "precipitation", "temperature").checkpoint()
    S.write_rain_gauge_csv(df, out_path)
    return df


def converted_rain_rows(inp: Inputs) -> DataFrame:
    """Readings of the converted cumulative exports, tip-rescaled and with trip warnings attached.

    A file belongs to the rain gauge of its network whose file prefix or
    file-name alias is exactly its name before ``_Cumulated``.
    """
    gauges = X.match_candidates(inp.table("series_catalog"), inp.table("station_aliases")).where("source = 'rain_gauge'")
    names = gauges.groupBy("network", "key").agg(F.max("station").alias("station"))
    files = inp.table("export_files").select(
        "path",
        folder_network("folder").alias("network"),
        folder_batch_seq("folder").alias("batch_seq"),
        F.lower(F.trim(F.regexp_replace("file_name", r"_Cumulated\.csv$", ""))).alias("key"),
    )
    wide = converted_exports(inp).join(files.join(names, ["network", "key"]).distinct(), "path").select(
        "path",
        "station",
        "batch_seq",
        F.coalesce("line_no", F.lit(0)).alias("line_no"),
        "ts",
        F.col("temperature").alias("Temperature"),
        F.col("precipitation").alias("Precipitation"),
    )
    rows = X.to_long(wide, "rain_gauge", SOURCE_PARAMETERS["rain_gauge"])
    return attach_batch_warnings(X.rescale_tips(rows, X.tip_factors(rows)), inp.table("field_notes"))


def rejected_cumulative_exports(inp: Inputs) -> DataFrame:
    """``path`` of every cumulative export whose header lacks a column, names one twice or has no exact time column."""
    files = inp.table("export_files").where(F.col("file_name").rlike(r"_Cumulated\.csv$")).select("path").distinct()
    return files.join(cumulative_headers(inp.lines.join(files, "path")), "path", "left_anti")


def ingest_cumulative_rain(spark: SparkSession, root: str) -> DataFrame:
    """Cumulative rain exports, converted to five-minute totals, merged into the rain gauge archive."""
    return ingest_cumulative_rain_to(spark, root, new_job_folder(spark, "cumulative-rain"))


def ingest_cumulative_rain_to(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the merged rain archive to ``out_path/archive`` and the rejected files to ``out_path/rejected``."""
    inp = Inputs(spark, root)
    rejected_cumulative_exports(inp).write.parquet(f"{out_path}/rejected")
    merge_with_archive(inp, converted_rain_rows(inp), ["rain_gauge"]).write.parquet(f"{out_path}/archive")
    return spark.read.parquet(f"{out_path}/archive")


def export_archive_csv(spark: SparkSession, root: str) -> DataFrame:
    """The archive in the legacy layout, written as one CSV per catalogued series."""
    return export_archive_csv_to(spark, root, f"{new_job_folder(spark, 'series-csv')}/files")


def export_archive_csv_to(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write one time-sorted CSV per catalogued series into the new folder ``out_path``."""
    rows = S.export_rows(T.archive(spark, root), T.catalog(spark, root))
    S.write_series_csv(rows, out_path)
    return rows


def import_series_csv(spark: SparkSession, csv_path: str, catalog: DataFrame, archive_path: str) -> DataFrame:
    """Load one CSV per series, as a legacy archive keeps them, into a new archive table at ``archive_path``."""
    S.write_archive(S.read_series_csv(spark, csv_path, catalog), archive_path)
    return S.read_archive(spark, archive_path, hide_null_winners=False).select(*ARCHIVE_COLUMNS)


# ---------------------------------------------------------------------------
# Result SQL (DuckDB dialect)

_FILLED_COUNTERS_SQL = """
f AS (
  SELECT station, file, row_seq, ts, counter,
         last_value(counter IGNORE NULLS) OVER w AS cf, last_value(temperature IGNORE NULLS) OVER w AS tf
  FROM counter_log WINDOW w AS (PARTITION BY file ORDER BY row_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
d AS (SELECT *, cf - lag(cf) OVER (PARTITION BY file ORDER BY row_seq) AS delta FROM f)"""

COUNTER_RESETS_SQL = (
    "WITH"
    + _FILLED_COUNTERS_SQL
    + """
SELECT station, file, count(*) FILTER (WHERE delta < 0) AS resets,
       coalesce(sum(delta) FILTER (WHERE delta < 0), 0) AS negative_total,
       arg_min(counter, row_seq) FILTER (WHERE counter IS NOT NULL) AS first_counter,
       arg_max(counter, row_seq) FILTER (WHERE counter IS NOT NULL) AS last_counter
FROM d GROUP BY ALL"""
)

CUMULATIVE_TO_INTERVAL_SQL = (
    "WITH"
    + _FILLED_COUNTERS_SQL
    + """,
r AS (SELECT *, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000 AS bin FROM d WHERE ts IS NOT NULL),
s AS (SELECT file, bin, sum(delta) AS p FROM r GROUP BY ALL),
sp AS (SELECT station, file, min(bin) AS b0, max(bin) AS b1 FROM r GROUP BY ALL),
g AS (SELECT station, file, unnest(generate_series(b0, b1, 300000000)) AS bin FROM sp),
t AS (SELECT file, bin, tf FROM r WHERE epoch_us(ts) = bin)
SELECT g.station, g.file, make_timestamp(g.bin) AS ts, coalesce(s.p, 0) AS precipitation, t.tf AS temperature
FROM g LEFT JOIN s USING (file, bin) LEFT JOIN t USING (file, bin)"""
)

TIP_SCALE_AUDIT_SQL = """
WITH c AS (SELECT station, file, round(value, 6) AS v, count(*) AS c FROM observations
           WHERE parameter = 'Precipitation' GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY station, file ORDER BY v IS NULL, c DESC, v) AS rn FROM c),
x AS (SELECT station, file, count(v) AS distinct_values, max(v) FILTER (WHERE rn = 2) AS second FROM r GROUP BY ALL)
SELECT station, file, distinct_values, second,
       CASE WHEN second IS NOT NULL AND second <> 0.2 THEN 0.2 ELSE 1.0 END AS factor FROM x"""


def ingest_level_workbooks(spark: SparkSession, workbook_folder: str, root: str) -> DataFrame:
    """Water level workbooks under ``workbook_folder`` merged into the level archive of ``root``.

    The workbooks are read like the CSV exports (see :mod:`loggerlake.sources.workbooks`)
    and merged under the level rule: dry rows dropped, last row wins, empty winners removed.
    """
    inp = Inputs(spark, root)
    return _merge_workbooks(inp, W.workbook_files(spark, workbook_folder))


def ingest_level_xlsx(spark: SparkSession, root: str) -> DataFrame:
    """The workbooks of the table ``level_workbooks`` merged into the level archive."""
    inp = Inputs(spark, root)
    return _merge_workbooks(inp, inp.table("level_workbooks"))


def _merge_workbooks(inp: Inputs, workbooks: DataFrame) -> DataFrame:
    rows = W.parse_level_workbooks(W.workbook_rows(workbooks), inp.table("series_catalog"), inp.table("station_aliases"))
    return merge_with_archive(inp, rows, ["level"])

_DISCOVERED_SQL = r"""
f AS (
  SELECT path, folder, file_name,
         lower(regexp_extract(file_name, '\.([^.]+)$', 1)) AS ext,
         regexp_replace(file_name, '\.[^.]+$', '') AS stem,
         nullif(regexp_extract(folder, '(^|/)data-([^/]+)/', 2), '') AS net,
         CAST(CASE WHEN regexp_matches(folder, '[0-9]{1,2}[_-][0-9]{1,2}[_-][0-9]{2}/?$') THEN
           '20' || regexp_extract(folder, '([0-9]{1,2})[_-]([0-9]{1,2})[_-]([0-9]{2})/?$', 3)
           || lpad(regexp_extract(folder, '([0-9]{1,2})[_-]([0-9]{1,2})[_-]([0-9]{2})/?$', 1), 2, '0')
           || lpad(regexp_extract(folder, '([0-9]{1,2})[_-]([0-9]{1,2})[_-]([0-9]{2})/?$', 2), 2, '0') END AS BIGINT) AS batch_seq
  FROM export_files
),
st AS (SELECT DISTINCT station, source, network FROM series_catalog),
c AS (
  SELECT lower(trim(file_prefix)) AS key, station, source, network FROM series_catalog
  UNION
  SELECT lower(trim(a.alias)), st.station, st.source, st.network
  FROM station_aliases a JOIN st ON lower(trim(a.station)) = lower(trim(st.station)) WHERE a.kind = 'file_name'
),
m AS (
  SELECT f.path, c.station, c.source,
         row_number() OVER (PARTITION BY f.path ORDER BY length(c.key) DESC, c.network = 'shared', c.station DESC) AS rn
  FROM f JOIN c ON (c.network = f.net OR c.network = 'shared')
   AND (lower(f.stem) = c.key OR starts_with(lower(f.stem), c.key || '_') OR starts_with(lower(f.stem), c.key || ' '))
),
k AS (
  SELECT f.*, m.station AS m_station,
         CASE WHEN m.source = 'rain_gauge' AND f.ext = 'csv' AND contains(lower(f.stem), '_cumulated') THEN 'cumulative'
              WHEN m.source = 'rain_gauge' AND f.ext = 'csv' THEN 'rain'
              WHEN m.source = 'soil' AND f.ext = 'dat' THEN 'soil'
              WHEN m.source = 'level' AND f.ext IN ('csv', 'xlsx') THEN 'level'
              WHEN m.source = 'pressure' AND f.ext = 'csv' THEN 'pressure' END AS kind
  FROM f LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (path)
),
d AS (
  SELECT path, folder, CASE WHEN kind IS NOT NULL THEN m_station END AS station, kind,
         CASE WHEN kind = 'pressure' THEN nullif(regexp_extract(stem, '^\S+ ([0-9]{4})', 1), '') END AS channel, batch_seq
  FROM k
)"""

DISCOVER_FILES_SQL = "WITH" + _DISCOVERED_SQL + "\nSELECT path, station, kind, channel, batch_seq FROM d"

FIRST_FILE_SQL = (
    "WITH"
    + _DISCOVERED_SQL
    + """
SELECT folder, station, kind, channel, min(path) AS path, count(*) AS n_matches
FROM d WHERE kind IS NOT NULL GROUP BY folder, station, kind, channel"""
)

_LINES_SQL = r"""
l AS (
  SELECT path, line_no, regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), '') AS line FROM export_lines
)"""

_PLAIN_SQL = r"CASE WHEN regexp_full_match(trim({c}), '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim({c}) AS DOUBLE) END"


def _merged_sql(source: str, rows: str) -> str:
    return f""",
arrivals AS (
  SELECT source, station, parameter, ts, value, CASE WHEN warning = 'NaN' THEN NULL ELSE warning END AS warning,
         CAST(0 AS BIGINT) AS batch_seq, '' AS file, CAST(0 AS BIGINT) AS row_seq
  FROM archive WHERE source = '{source}'
  UNION ALL
  SELECT '{source}', station, parameter, ts, value, CAST(NULL AS VARCHAR), batch_seq, path, line_no FROM {rows}
),""" + RESOLVED_SQL + "\nSELECT * FROM resolved"


INGEST_PRESSURE_SQL = (
    "WITH"
    + _DISCOVERED_SQL
    + ","
    + _LINES_SQL
    + f""",
ch AS (SELECT DISTINCT station, channel, parameter FROM series_catalog WHERE source = 'pressure'),
pc AS (
  SELECT d.path, d.station, ch.parameter, d.batch_seq, l.line_no, string_split(l.line, ';') AS cells
  FROM d JOIN l USING (path) JOIN ch ON ch.station = d.station AND ch.channel = d.channel
  WHERE d.kind = 'pressure' AND trim(l.line) <> ''
),
p AS (
  SELECT *, trim(concat_ws(' ', cells[1], cells[2])) AS t_text,
         try_strptime(trim(concat_ws(' ', cells[1], cells[2])), '%d.%m.%Y %H:%M') AS ts,
         cells[3] AS raw, {_PLAIN_SQL.format(c="cells[3]")} AS value
  FROM pc
),
bad AS (SELECT DISTINCT path FROM p WHERE ts IS NULL AND trim(t_text) <> ''),
rows AS (SELECT * FROM p WHERE path NOT IN (SELECT path FROM bad) AND ts IS NOT NULL AND (raw IS NULL OR raw <> '---'))"""
    + _merged_sql("pressure", "rows")
)


def _wide_sql(kind: str, header_line: int, first_line: int, cols: str, time_fmt: str, params: list[str]) -> str:
    unpivot = "\n  UNION ALL\n  ".join(
        f"SELECT path, station, batch_seq, line_no, ts, '{p}' AS parameter, {_PLAIN_SQL.format(c=f'cells[i_{p}]')} AS value FROM ok"
        for p in params
    )
    return f""",
fl AS (
  SELECT d.path, d.station, d.batch_seq, l.line_no,
         list_transform(string_split(l.line, ','), lambda x: regexp_replace(trim(x), '^"|"$', '', 'g')) AS cells
  FROM d JOIN l USING (path) WHERE d.kind = '{kind}' AND ({'d.path ILIKE ' + chr(39) + '%.csv' + chr(39) if kind == 'level' else 'TRUE'})
),
h AS (SELECT path, {cols} FROM fl WHERE line_no = {header_line}),
x AS (SELECT fl.*, h.* EXCLUDE (path) FROM fl LEFT JOIN h USING (path) WHERE fl.line_no >= {first_line} AND len(fl.cells) > 0
      AND trim(array_to_string(fl.cells, ',')) <> ''),
t AS (SELECT *, cells[i_ts] AS t_text, try_strptime(trim(cells[i_ts]), '{time_fmt}') AS ts FROM x WHERE coalesce(header_ok, false)),
bad AS (SELECT DISTINCT path FROM t WHERE ts IS NULL AND coalesce(trim(t_text), '') <> ''),
ok AS (SELECT * FROM t WHERE path NOT IN (SELECT path FROM bad) AND ts IS NOT NULL),
rows AS (
  {unpivot}
)"""


def _pos(needle: str) -> str:
    return f"[i FOR i IN range(1, len(cells) + 1) IF contains(cells[i], '{needle}')]"


_SOIL_COLS = ", ".join(
    [f"{_pos(n)}[1] AS i_{p}" for p, n in (("ts", "TIMESTAMP"), ("VWC", "VWC_"), ("EC", "EC_"), ("Temp", "T_"))]
    + [
        "(" + " AND ".join(f"len({_pos(n)}) = 1" for n in ("TIMESTAMP", "VWC_", "EC_", "T_")) + ") AS header_ok"
    ]
)

INGEST_SOIL_SQL = (
    "WITH"
    + _DISCOVERED_SQL
    + ","
    + _LINES_SQL
    + _wide_sql("soil", 2, 5, _SOIL_COLS, "%Y-%m-%d %H:%M:%S", ["VWC", "EC", "Temp"])
    + _merged_sql("soil", "rows")
)

_LEVEL_REST = "[i FOR i IN range(1, len(cells) + 1) IF lower(cells[i]) NOT IN ('sample', 'datetime')]"
_LEVEL_COLS = (
    "list_position(list_transform(cells, lambda x: lower(x)), 'datetime') AS i_ts, "
    f"{_LEVEL_REST}[1] AS i_water_temp, {_LEVEL_REST}[2] AS i_logger_temp, {_LEVEL_REST}[3] AS i_water_height, "
    "(list_position(list_transform(cells, lambda x: lower(x)), 'sample') IS NOT NULL "
    f"AND list_position(list_transform(cells, lambda x: lower(x)), 'datetime') IS NOT NULL AND len({_LEVEL_REST}) >= 3) AS header_ok"
)

INGEST_LEVEL_SQL = (
    "WITH"
    + _DISCOVERED_SQL
    + ","
    + _LINES_SQL
    + _wide_sql("level", 1, 2, _LEVEL_COLS, "%d/%m/%Y %H:%M:%S", ["water_temp", "logger_temp", "water_height"])
    + _merged_sql("level", "rows")
)

_RAIN_POS = {
    "ts": "Date",
    "Temperature": "Temp",
    "Precipitation": "Niederschlag",
}
_RAIN_HDR = ", ".join(
    [f"[i FOR i IN range(1, len(cells) + 1) IF contains(cells[i], '{n}')][1] AS i_{p}" for p, n in _RAIN_POS.items()]
    + [
        "("
        + " AND ".join(f"len([i FOR i IN range(1, len(cells) + 1) IF contains(cells[i], '{n}')]) = 1" for n in _RAIN_POS.values())
        + ") AS header_ok"
    ]
)

INGEST_RAIN_GAUGE_SQL = (
    "WITH"
    + _DISCOVERED_SQL
    + ","
    + _LINES_SQL
    + f""",
rl AS (SELECT d.path, d.station, d.batch_seq, l.line_no, l.line FROM d JOIN l USING (path) WHERE d.kind = 'rain'),
h AS (
  SELECT path, {_RAIN_HDR}
  FROM (SELECT path, CASE WHEN contains(line, '"') THEN regexp_extract_all(line, '"([^"]*)"', 1)
                          ELSE list_transform(string_split(line, ','), lambda x: trim(x)) END AS cells
        FROM rl WHERE line_no = 2)
),
x AS (
  SELECT rl.path, rl.station, rl.batch_seq, rl.line_no, string_split(rl.line, ',') AS cells, h.* EXCLUDE (path)
  FROM rl JOIN h USING (path) WHERE rl.line_no >= 3 AND trim(rl.line) <> '' AND h.header_ok
),
t AS (
  SELECT *, coalesce(try_strptime(trim(cells[i_ts]), '%m/%d/%y %I:%M:%S %p'),
                     try_strptime(trim(cells[i_ts]), '%m/%d/%Y %H:%M'),
                     try_strptime(trim(cells[i_ts]), '%d/%m/%y %H:%M:%S')) AS ts,
         {_PLAIN_SQL.format(c="cells[i_Temperature]")} AS temperature,
         {_PLAIN_SQL.format(c="cells[i_Precipitation]")} AS precipitation
  FROM x
),
fc AS (SELECT station, path, round(precipitation, 6) AS v, count(*) AS c FROM t WHERE precipitation IS NOT NULL GROUP BY ALL),
fr AS (SELECT *, row_number() OVER (PARTITION BY station, path ORDER BY c DESC, v) AS rn FROM fc),
fx AS (SELECT station, path, CASE WHEN max(v) FILTER (WHERE rn = 2) IS NOT NULL AND max(v) FILTER (WHERE rn = 2) <> 0.2
                                  THEN 0.2 ELSE 1.0 END AS factor FROM fr GROUP BY ALL),
long AS (
  SELECT t.path, t.station, t.batch_seq, t.line_no, t.ts, 'Temperature' AS parameter, t.temperature AS value FROM t WHERE t.ts IS NOT NULL
  UNION ALL
  SELECT t.path, t.station, t.batch_seq, t.line_no, t.ts, 'Precipitation', t.precipitation * coalesce(fx.factor, 1.0)
  FROM t LEFT JOIN fx USING (station, path) WHERE t.ts IS NOT NULL
),
w AS (
  SELECT g.path, g.line_no, g.parameter,
         nullif(array_to_string(list_sort(list_distinct(list(lower(trim(n.label))) FILTER (WHERE n.label IS NOT NULL AND trim(n.label) <> ''))), ';'), '') AS warning
  FROM long g LEFT JOIN field_notes n ON n.action = 'warn' AND n.station = g.station AND n.batch_seq = g.batch_seq
       AND (n.parameter IS NULL OR n.parameter = g.parameter)
  GROUP BY ALL
),
arrivals AS (
  SELECT source, station, parameter, ts, value, CASE WHEN warning = 'NaN' THEN NULL ELSE warning END AS warning,
         CAST(0 AS BIGINT) AS batch_seq, '' AS file, CAST(0 AS BIGINT) AS row_seq
  FROM archive WHERE source = 'rain_gauge'
  UNION ALL
  SELECT 'rain_gauge', g.station, g.parameter, g.ts, g.value, w.warning, g.batch_seq, g.path, g.line_no
  FROM long g JOIN w USING (path, line_no, parameter)
),"""
    + RESOLVED_SQL
    + "\nSELECT * FROM resolved"
)

TIMESTAMP_FORMAT_AUDIT_SQL = (
    "WITH"
    + _LINES_SQL
    + """,
f AS (SELECT path FROM export_files WHERE lower(file_name) LIKE '%.csv'),
r AS (SELECT DISTINCT l.path FROM l JOIN f USING (path) WHERE l.line_no = 2 AND contains(l.line, 'Niederschlag')),
x AS (SELECT l.path, trim(regexp_replace(trim(string_split(l.line, ',')[2]), '^"|"$', '', 'g')) AS t
      FROM l JOIN r USING (path) WHERE l.line_no >= 3 AND trim(l.line) <> ''),
k AS (SELECT path, CASE WHEN try_strptime(t, '%m/%d/%y %I:%M:%S %p') IS NOT NULL THEN 1
                        WHEN try_strptime(t, '%m/%d/%Y %H:%M') IS NOT NULL THEN 2
                        WHEN try_strptime(t, '%d/%m/%y %H:%M:%S') IS NOT NULL THEN 3 END AS fmt FROM x)
SELECT r.path, count(k.path) AS rows, count(*) FILTER (WHERE fmt = 1) AS fmt1, count(*) FILTER (WHERE fmt = 2) AS fmt2,
       count(*) FILTER (WHERE fmt = 3) AS fmt3, count(k.path) FILTER (WHERE fmt IS NULL) AS unparsed
FROM r LEFT JOIN k ON k.path = r.path GROUP BY r.path"""
)

EXPORT_ARCHIVE_CSV_SQL = """
WITH c AS (SELECT DISTINCT ON (source, station, parameter) source, station, parameter, series_name FROM series_catalog)
SELECT c.series_name, strftime(a.ts, '%Y-%m-%d %H:%M:%S') AS DateTimeUTC, a.value AS DataValue,
       CASE WHEN a.warning = 'NaN' THEN NULL ELSE a.warning END AS Warning
FROM archive a JOIN c USING (source, station, parameter)
WHERE NOT (a.source IN ('rain_gauge', 'level') AND a.value IS NULL)"""

_CONVERTED_SQL = (
    "WITH"
    + _LINES_SQL
    + f""",
cf AS (SELECT path FROM export_files WHERE regexp_matches(file_name, '_Cumulated\\.csv$')),
cl AS (SELECT l.* FROM l JOIN cf USING (path)),
h AS (
  SELECT path,
         list_position(cells, 'Date Time, GMT+00:00') AS i_ts,
         len([i FOR i IN range(1, len(cells) + 1) IF cells[i] = 'Date Time, GMT+00:00']) = 1 AS t_ok,
         [i FOR i IN range(1, len(cells) + 1) IF contains(cells[i], 'Niederschlag')] AS ps,
         [i FOR i IN range(1, len(cells) + 1) IF contains(cells[i], 'Temp')] AS ts_
  FROM (SELECT path, CASE WHEN contains(line, '"') THEN regexp_extract_all(line, '"([^"]*)"', 1)
                          ELSE list_transform(string_split(line, ','), lambda x: trim(x)) END AS cells
        FROM cl WHERE line_no = 2)
),
good AS (SELECT path, i_ts, ps[1] AS i_p, ts_[1] AS i_t FROM h WHERE t_ok AND len(ps) = 1 AND len(ts_) = 1),
x AS (
  SELECT cl.path, cl.line_no, string_split(cl.line, ',') AS cells, good.* EXCLUDE (path)
  FROM cl JOIN good USING (path) WHERE cl.line_no >= 3 AND trim(cl.line) <> ''
),
t AS (
  SELECT path, line_no,
         coalesce(try_strptime(trim(cells[i_ts]), '%m/%d/%y %I:%M:%S %p'), try_strptime(trim(cells[i_ts]), '%m/%d/%Y %H:%M')) AS ts,
         {_PLAIN_SQL.format(c="cells[i_p]")} AS counter, {_PLAIN_SQL.format(c="cells[i_t]")} AS temperature
  FROM x
),
f AS (
  SELECT path, line_no, ts, last_value(counter IGNORE NULLS) OVER w AS cf, last_value(temperature IGNORE NULLS) OVER w AS tf
  FROM t WINDOW w AS (PARTITION BY path ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
dl AS (SELECT *, cf - lag(cf) OVER (PARTITION BY path ORDER BY line_no) AS delta FROM f),
r AS (SELECT *, CAST(floor(epoch_us(ts) / 300000000) AS BIGINT) * 300000000 AS bin FROM dl WHERE ts IS NOT NULL),
s AS (SELECT path, bin, sum(delta) AS p FROM r GROUP BY ALL),
sp AS (SELECT path, min(bin) AS b0, max(bin) AS b1 FROM r GROUP BY ALL),
g AS (SELECT path, unnest(generate_series(b0, b1, 300000000)) AS bin FROM sp),
tt AS (SELECT path, bin, tf, line_no FROM r WHERE epoch_us(ts) = bin)
SELECT g.path, make_timestamp(g.bin) AS ts, coalesce(s.p, 0) AS precipitation, tt.tf AS temperature, coalesce(tt.line_no, 0) AS line_no
FROM g LEFT JOIN s USING (path, bin) LEFT JOIN tt USING (path, bin)"""
)

CONVERT_CUMULATIVE_EXPORTS_SQL = f"SELECT path, ts, precipitation, temperature FROM ({_CONVERTED_SQL})"

INGEST_CUMULATIVE_RAIN_SQL = (
    f"WITH conv AS ({_CONVERTED_SQL}),"
    + r"""
st AS (SELECT DISTINCT station, network FROM series_catalog WHERE source = 'rain_gauge'),
keys AS (
  SELECT network, lower(trim(file_prefix)) AS key, station FROM series_catalog WHERE source = 'rain_gauge'
  UNION
  SELECT st.network, lower(trim(a.alias)), st.station
  FROM station_aliases a JOIN st ON lower(trim(a.station)) = lower(trim(st.station)) WHERE a.kind = 'file_name'
),
names AS (SELECT network, key, max(station) AS station FROM keys GROUP BY ALL),
fl AS (
  SELECT DISTINCT f.path, n.station, strptime(replace(regexp_extract(f.folder, '[^/]+$'), '-', '_'), '%m_%d_%y') AS trip
  FROM export_files f JOIN names n
    ON n.network = regexp_extract(f.folder, 'data-([^/]+)/', 1) AND n.key = lower(trim(replace(f.file_name, '_Cumulated.csv', '')))
),
w AS (SELECT fl.*, CAST(strftime(trip, '%Y%m%d') AS BIGINT) AS batch_seq, conv.* EXCLUDE (path) FROM conv JOIN fl USING (path)),
fc AS (SELECT path, round(precipitation, 6) AS v, count(*) AS c FROM w GROUP BY ALL),
fr AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY c DESC, v) AS rn FROM fc),
fx AS (SELECT path, CASE WHEN max(v) FILTER (WHERE rn = 2) <> 0.2 THEN 0.2 ELSE 1.0 END AS factor FROM fr GROUP BY path),
long AS (
  SELECT path, station, batch_seq, line_no, ts, 'Temperature' AS parameter, temperature AS value FROM w
  UNION ALL
  SELECT path, station, batch_seq, line_no, ts, 'Precipitation', precipitation * factor FROM w JOIN fx USING (path)
),
lab AS (
  SELECT g.station, g.batch_seq, g.parameter, string_agg(DISTINCT lower(trim(n.label)), ';' ORDER BY lower(trim(n.label))) AS warning
  FROM (SELECT DISTINCT station, batch_seq, parameter FROM long) g
  JOIN field_notes n ON n.action = 'warn' AND n.station = g.station AND n.batch_seq = g.batch_seq
   AND (n.parameter IS NULL OR n.parameter = g.parameter)
  WHERE trim(n.label) <> '' GROUP BY ALL
),
arrivals AS (
  SELECT source, station, parameter, ts, value, CASE WHEN warning = 'NaN' THEN NULL ELSE warning END AS warning,
         CAST(0 AS BIGINT) AS batch_seq, '' AS file, CAST(0 AS BIGINT) AS row_seq
  FROM archive WHERE source = 'rain_gauge'
  UNION ALL
  SELECT 'rain_gauge', station, parameter, ts, value, lab.warning, batch_seq, path, line_no
  FROM long LEFT JOIN lab USING (station, batch_seq, parameter)
),"""
    + RESOLVED_SQL
    + "\nSELECT * FROM resolved"
)

INGEST_ALL_SOURCES_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({q})" for q in (INGEST_RAIN_GAUGE_SQL, INGEST_PRESSURE_SQL, INGEST_SOIL_SQL, INGEST_LEVEL_SQL)
)

VALUE_TOKEN_AUDIT_SQL = (
    "WITH"
    + _DISCOVERED_SQL
    + ","
    + _LINES_SQL
    + f""",
dl AS (SELECT d.kind, lower(regexp_extract(d.path, '\\.([^.]+)$', 1)) AS ext, l.* FROM d JOIN l USING (path) WHERE d.kind IN ('rain', 'soil', 'level', 'pressure')),
cells AS (
  SELECT kind, path, line_no, line,
         CASE WHEN contains(line, '"') AND line_no = CASE kind WHEN 'level' THEN 1 ELSE 2 END
              THEN regexp_extract_all(line, '"([^"]*)"', 1)
              ELSE list_transform(string_split(line, ','), lambda x: regexp_replace(trim(x), '^"|"$', '', 'g')) END AS c
  FROM dl WHERE kind <> 'level' OR ext = 'csv'
),
rh AS (SELECT path, {_RAIN_HDR.replace('cells', 'c')} FROM cells WHERE kind = 'rain' AND line_no = 2),
sh AS (SELECT path, {_SOIL_COLS.replace('cells', 'c')} FROM cells WHERE kind = 'soil' AND line_no = 2),
lh AS (SELECT path, {_LEVEL_COLS.replace('cells', 'c')} FROM cells WHERE kind = 'level' AND line_no = 1),
tok AS (
  SELECT 'rain' AS kind, x.path, unnest([x.c[h.i_Temperature], x.c[h.i_Precipitation]]) AS cell
  FROM cells x JOIN rh h USING (path) WHERE x.kind = 'rain' AND x.line_no >= 3 AND trim(x.line) <> '' AND h.header_ok
  UNION ALL
  SELECT 'soil', x.path, unnest([x.c[h.i_VWC], x.c[h.i_EC], x.c[h.i_Temp]])
  FROM cells x JOIN sh h USING (path) WHERE x.kind = 'soil' AND x.line_no >= 5 AND trim(x.line) <> '' AND h.header_ok
  UNION ALL
  SELECT 'level', x.path, unnest([x.c[h.i_water_temp], x.c[h.i_logger_temp], x.c[h.i_water_height]])
  FROM cells x JOIN lh h USING (path) WHERE x.kind = 'level' AND x.line_no >= 2 AND trim(x.line) <> '' AND h.header_ok
  UNION ALL
  SELECT 'pressure', path, string_split(line, ';')[3] FROM dl WHERE kind = 'pressure' AND trim(line) <> ''
),
t AS (SELECT kind, path, regexp_replace(trim(coalesce(cell, '')), '^[\\s"]+|[\\s"]+$', '', 'g') AS token FROM tok)
SELECT kind, token, count(*) AS cells, count(DISTINCT path) AS files FROM t
WHERE NOT regexp_full_match(token, '[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?')
GROUP BY ALL"""
)

INGEST_REPORT_SQL = (
    "WITH"
    + _DISCOVERED_SQL
    + ","
    + _LINES_SQL
    + f""",
exp_st AS (
  SELECT DISTINCT station, network, CASE WHEN source = 'rain_gauge' THEN 'rain' ELSE source END AS kind,
         CASE WHEN source = 'pressure' THEN channel END AS channel
  FROM series_catalog WHERE network <> 'shared'
),
fo AS (SELECT DISTINCT folder, nullif(regexp_extract(folder, '(^|/)data-([^/]+)/', 2), '') AS network FROM export_files),
expected AS (SELECT fo.folder, exp_st.station, exp_st.kind, exp_st.channel FROM exp_st JOIN fo USING (network)),
chosen AS (
  SELECT folder, station, kind, channel, path FROM d
  WHERE kind IN ('rain', 'soil', 'pressure') OR (kind = 'level' AND lower(path) LIKE '%.csv')
),
dl AS (SELECT d.kind, l.* FROM d JOIN l USING (path) WHERE d.path IN (SELECT path FROM chosen)),
cells AS (
  SELECT kind, path, line_no, line,
         CASE WHEN contains(line, '"') AND line_no = CASE kind WHEN 'level' THEN 1 ELSE 2 END
              THEN regexp_extract_all(line, '"([^"]*)"', 1)
              ELSE list_transform(string_split(line, ','), lambda x: regexp_replace(trim(x), '^"|"$', '', 'g')) END AS c
  FROM dl
),
rh AS (SELECT path, {_RAIN_HDR.replace('cells', 'c')} FROM cells WHERE kind = 'rain' AND line_no = 2),
sh AS (SELECT path, {_SOIL_COLS.replace('cells', 'c')} FROM cells WHERE kind = 'soil' AND line_no = 2),
lh AS (SELECT path, {_LEVEL_COLS.replace('cells', 'c')} FROM cells WHERE kind = 'level' AND line_no = 1),
parsed AS (
  SELECT x.path, coalesce(h.header_ok, false) AS header_ok, false AS strict, trim(x.c[h.i_ts]) AS t_text,
         coalesce(try_strptime(trim(x.c[h.i_ts]), '%m/%d/%y %I:%M:%S %p'), try_strptime(trim(x.c[h.i_ts]), '%m/%d/%Y %H:%M'),
                  try_strptime(trim(x.c[h.i_ts]), '%d/%m/%y %H:%M:%S')) AS ts
  FROM cells x LEFT JOIN rh h USING (path) WHERE x.kind = 'rain' AND x.line_no >= 3 AND trim(x.line) <> ''
  UNION ALL
  SELECT x.path, coalesce(h.header_ok, false), true, trim(x.c[h.i_ts]), try_strptime(trim(x.c[h.i_ts]), '%Y-%m-%d %H:%M:%S')
  FROM cells x LEFT JOIN sh h USING (path) WHERE x.kind = 'soil' AND x.line_no >= 5 AND trim(x.line) <> ''
  UNION ALL
  SELECT x.path, coalesce(h.header_ok, false), true, trim(x.c[h.i_ts]), try_strptime(trim(x.c[h.i_ts]), '%d/%m/%Y %H:%M:%S')
  FROM cells x LEFT JOIN lh h USING (path) WHERE x.kind = 'level' AND x.line_no >= 2 AND trim(x.line) <> ''
  UNION ALL
  SELECT path, true, true, trim(concat_ws(' ', string_split(line, ';')[1], string_split(line, ';')[2])),
         try_strptime(trim(concat_ws(' ', string_split(line, ';')[1], string_split(line, ';')[2])), '%d.%m.%Y %H:%M')
  FROM dl WHERE kind = 'pressure' AND trim(line) <> ''
),
stats AS (
  SELECT path, count(*) AS lines,
         count(*) FILTER (WHERE ts IS NULL AND coalesce(t_text, '') <> '') AS bad_times,
         count(*) FILTER (WHERE ts IS NULL) AS null_times, count(DISTINCT ts) AS distinct_ts
  FROM parsed GROUP BY path
),
rv AS (
  SELECT x.path, {_PLAIN_SQL.format(c="x.c[h.i_Precipitation]")} AS v
  FROM cells x JOIN rh h USING (path) WHERE x.kind = 'rain' AND x.line_no >= 3 AND trim(x.line) <> '' AND h.header_ok
),
fc AS (SELECT path, round(v, 6) AS v, count(*) AS c FROM rv WHERE v IS NOT NULL GROUP BY ALL),
fr AS (SELECT *, row_number() OVER (PARTITION BY path ORDER BY c DESC, v) AS rn FROM fc),
fx AS (SELECT path, CASE WHEN max(v) FILTER (WHERE rn = 2) IS NOT NULL AND max(v) FILTER (WHERE rn = 2) <> 0.2
                         THEN 0.2 ELSE 1.0 END AS factor FROM fr GROUP BY ALL),
hd AS (SELECT path, header_ok FROM rh UNION ALL SELECT path, header_ok FROM sh UNION ALL SELECT path, header_ok FROM lh),
rep AS (
  SELECT e.folder, e.station, e.kind, e.channel, c.path, s.*,
         CASE WHEN c.path IS NULL THEN 'missing' WHEN NOT coalesce(hd.header_ok, e.kind = 'pressure') THEN 'bad_header'
              WHEN e.kind <> 'rain' AND s.bad_times > 0 THEN 'bad_timestamp' ELSE 'ok' END AS status, fx.factor
  FROM expected e
  LEFT JOIN chosen c ON c.folder = e.folder AND c.station = e.station AND c.kind = e.kind AND c.channel IS NOT DISTINCT FROM e.channel
  LEFT JOIN stats s ON s.path = c.path LEFT JOIN hd ON hd.path = c.path LEFT JOIN fx ON fx.path = c.path
)
SELECT folder, station, channel, path, status,
       CAST(CASE WHEN status = 'ok' THEN coalesce(lines, 0) ELSE 0 END AS BIGINT) AS rows,
       CAST(CASE WHEN status = 'ok' AND kind = 'rain' THEN coalesce(null_times, 0) ELSE 0 END AS BIGINT) AS dropped_times,
       CAST(CASE WHEN status = 'ok' THEN coalesce(lines - distinct_ts, 0) ELSE 0 END AS BIGINT) AS duplicates,
       CASE WHEN kind = 'rain' THEN CASE WHEN status = 'ok' THEN coalesce(factor, 1.0) ELSE 1.0 END END AS factor
FROM rep"""
)
