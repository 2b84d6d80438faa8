"""Incremental ingest: new export files parsed into the append-only observations log.

Raw exports land as text files in trip folders under a landing root. A
file stream (oldest modification time first) hands each new file to the
job whole, so every step is row-local: the file is matched to its station
through the per-network name maps (a stream-static join), split into lines,
its header reduced to column positions, judged whole (bad header, or a
malformed time outside rain gauges), and only then exploded into readings.
The rows are appended to a Parquet log; the stream's checkpoint records the
files already seen, so a stopped job resumes with the unseen files only and
never rewrites a processed one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlake.sources import exports as X

LOG_COLUMNS = ["source", "station", "parameter", "ts", "value", "batch_seq", "file", "row_seq"]
_SOURCE_OF = {"rain": "rain_gauge", "soil": "soil", "level": "level"}


def file_lines(text: Column) -> Column:
    """A file's text as its lines, without carriage returns or a byte-order mark."""
    return F.transform(
        F.split(text, "\n"), lambda x: F.regexp_replace(F.regexp_replace(x, "\r$", ""), "^﻿", "")
    )


def _blank(c: Column) -> Column:
    return F.coalesce(F.trim(c) == "", F.lit(True))


def _explode_lines(df: DataFrame, first_line: int) -> DataFrame:
    out = df.select("*", F.posexplode("_lines").alias("_pos", "line")).withColumn("line_no", (F.col("_pos") + 1).cast("bigint"))
    return out.where((F.col("line_no") >= first_line) & ~_blank(F.col("line")))


def _dialect_rows(files: DataFrame, d: X.Dialect) -> DataFrame:
    m = files.where(F.col("kind") == d.kind)
    if d.kind == "level":
        m = m.where(F.col("ext") == "csv")
    hdr = X.csv_cells(F.get("_lines", d.header_line - 1))
    m = m.select("*", *d.positions(hdr))
    if d.strict_time:
        data = F.slice("_lines", d.first_line, F.greatest(F.size("_lines"), F.lit(1)))

        def bad(line: Column, time_at: Column) -> Column:
            t = F.get(X.csv_cells(line), time_at)
            return ~_blank(line) & ~_blank(t) & d.parse_time(t).isNull()

        # The lines meet the time's position as fields of one value: read as a column, the position
        # would be worked out from the whole file again for every line.
        file = F.struct(data.alias("lines"), F.col("_i_ts").alias("time_at"))
        m = m.where(~F.exists(F.array(file), lambda f: F.exists(f["lines"], lambda line: bad(line, f["time_at"]))))
    rows = X.parse_lines(d, _explode_lines(m, d.first_line))
    ok = rows.where(F.col("header_ok") & F.col("ts").isNotNull())
    long = X.to_long(ok, _SOURCE_OF[d.kind], d.parameters)
    return long.select(*LOG_COLUMNS)


def _pressure_rows(files: DataFrame, catalog: DataFrame) -> DataFrame:
    ch = catalog.where(F.col("source") == "pressure").select("station", "channel", "parameter").distinct()
    m = files.where(F.col("kind") == "pressure").join(ch, ["station", "channel"])

    def bad(line: Column) -> Column:
        cells = F.split(line, ";")
        t = F.trim(F.concat_ws(" ", F.get(cells, 0), F.get(cells, 1)))
        return ~_blank(line) & ~_blank(t) & X.parse_timestamp(t, X.PRESSURE_FORMAT).isNull()

    m = m.where(~F.exists("_lines", bad))
    lines = _explode_lines(m, 1)
    keep, cols = X.pressure_columns(drop_marker=True)
    rows = lines.where(keep).select("path", "station", "parameter", "batch_seq", "line_no", *cols)
    return rows.where(F.col("ts").isNotNull()).select(
        F.lit("pressure").alias("source"),
        "station",
        "parameter",
        "ts",
        "value",
        F.col("batch_seq").cast("bigint").alias("batch_seq"),
        F.col("path").alias("file"),
        F.col("line_no").cast("bigint").alias("row_seq"),
    )


def parse_export_files(files: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Long log rows from whole export files (``path``, ``folder``, ``file_name``, ``text``).

    Works on a static DataFrame and on a stream alike. Values keep their
    nulls; rain precipitation is not rescaled and nothing is merged.
    """
    m = X.match_files(files, X.candidate_maps(catalog, aliases)).withColumn("_lines", file_lines(F.col("text")))
    out = _pressure_rows(m, catalog)
    for d in (X.RAIN, X.SOIL, X.LEVEL):
        out = out.unionByName(_dialect_rows(m, d))
    return out


def landed_files(spark: SparkSession, landing: str) -> DataFrame:
    """A stream of whole files under ``landing``, oldest first, with their path relative to it."""
    raw = (
        spark.readStream.option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", 1000)
        .text(landing, wholetext=True)
        .select(F.col("value").alias("text"), F.col("_metadata.file_path").alias("_abs"))
    )
    root = landing.rstrip("/").split("://")[-1]
    abs_path = F.url_decode(F.regexp_replace("_abs", r"\+", "%2B"))
    rel = F.regexp_extract(abs_path, "^(?:file:)?/*" + re.escape(root.lstrip("/")) + "/(.*)$", 1)
    return raw.select(
        rel.alias("path"),
        F.regexp_extract(rel, r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract(rel, r"([^/]*)$", 1).alias("file_name"),
        "text",
    )


def ingest_incremental(
    spark: SparkSession, landing: str, catalog: DataFrame, aliases: DataFrame, log_path: str, checkpoint: str
) -> DataFrame:
    """Parse every export file not seen before into the log at ``log_path``; return the whole log.

    Runs until the files available now are processed (``availableNow``),
    so a scheduler can start it after each field trip; a restart after a
    stop continues from ``checkpoint``.
    """
    rows = parse_export_files(landed_files(spark, landing), catalog, aliases)
    q = (
        rows.writeStream.format("parquet")
        .option("path", log_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


LOG_SCHEMA = (
    "source string, station string, parameter string, ts timestamp, value double, "
    "batch_seq bigint, file string, row_seq bigint"
)
