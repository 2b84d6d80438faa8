"""Shared column names, table schemas and the per-source merge rules."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# A series is identified by (source, station, parameter).
KEY = ["source", "station", "parameter"]
SERIES_TS = KEY + ["ts"]
# Arrival order of a reading: field trip, export file, line number.
ORDER = ["batch_seq", "file", "row_seq"]

SOURCES = ("rain_gauge", "pressure", "soil", "level")

# Parameters of each logger kind, in the column order the loggers export them.
SOURCE_PARAMETERS = {
    "rain_gauge": ("Temperature", "Precipitation"),
    "pressure": ("wl", "temp", "ec"),
    "soil": ("VWC", "EC", "Temp"),
    "level": ("water_temp", "logger_temp", "water_height"),
}

OBSERVATION_SCHEMA = T.StructType(
    [
        T.StructField("source", T.StringType()),
        T.StructField("station", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("warning", T.StringType()),
        T.StructField("batch_seq", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("row_seq", T.LongType()),
    ]
)

FIELD_NOTE_SCHEMA = T.StructType(
    [
        T.StructField("note_id", T.LongType()),
        T.StructField("station", T.StringType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("start_ts", T.TimestampType()),
        T.StructField("end_ts", T.TimestampType()),
        T.StructField("action", T.StringType()),
    ]
)

ARCHIVE_COLUMNS = KEY + ["ts", "value", "warning"]


@dataclass(frozen=True)
class MergePolicy:
    """How duplicates of one (series, ts) are resolved.

    keep:        ``"last"`` or ``"first"`` row in arrival order wins.
    drop_before: null-valued batch rows are removed before resolving.
    drop_after:  a winner with a null value removes the reading.
    """

    keep: str
    drop_before: bool
    drop_after: bool


# The four logger kinds resolve overlapping downloads differently:
# rain gauges trust the newest row and delete readings that became null,
# pressure keeps the newest row even when null, soil lets the archive win,
# level ignores dry (null) batch rows and deletes null winners.
POLICIES = {
    "rain_gauge": MergePolicy(keep="last", drop_before=False, drop_after=True),
    "pressure": MergePolicy(keep="last", drop_before=False, drop_after=False),
    "soil": MergePolicy(keep="first", drop_before=False, drop_after=False),
    "level": MergePolicy(keep="last", drop_before=True, drop_after=True),
}

# Default network time span used by the clock check (inclusive days).
NETWORK_SPAN = ("2019-01-01", "2022-12-31")
