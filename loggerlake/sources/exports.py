"""Raw logger exports: matching listed files to stations and parsing their lines.

The listing (``export_files``) and the text lines (``export_lines``) are
tables, so the whole trip archive is parsed in one distributed pass: each
file's header is reduced to column positions in a frame with one row per
file, the data lines meet it by path, and every cell is parsed with
JVM-side expressions. Files are judged whole: a bad header or (outside rain
gauges) a malformed time rejects every line of the file, without stopping
the other files.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlake.functions.names import folder_batch_seq, folder_network
from loggerlake.functions.parsing import (
    LEVEL_FORMAT,
    PRESSURE_FORMAT,
    RAIN_FORMATS,
    SOIL_FORMAT,
    first_parsed,
    parse_timestamp,
    plain_number,
)

# Header substrings that pick the time and value columns of each dialect.
RAIN_COLUMNS = {"ts": "Date", "Temperature": "Temp", "Precipitation": "Niederschlag"}
SOIL_COLUMNS = {"ts": "TIMESTAMP", "VWC": "VWC_", "EC": "EC_", "Temp": "T_"}
LEVEL_PARAMETERS = ("water_temp", "logger_temp", "water_height")
# Exact header of the time column in cumulative rain exports.
CUMULATIVE_TIME_HEADER = "Date Time, GMT+00:00"
CUMULATIVE_COLUMNS = {"Precipitation": "Niederschlag", "Temperature": "Temp"}
# Logger kinds whose exports are text lines.
KINDS = ("rain", "soil", "level", "pressure")
# The pressure loggers' marker for "no reading".
NO_READING = "---"
# The tip size rain gauges should record, in mm.
TIP_MM = 0.2

# Comma outside double quotes.
_CSV_SPLIT = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop a trailing carriage return and a byte-order mark from every line."""
    text = F.regexp_replace(F.regexp_replace("line", "\r$", ""), "^﻿", "")
    return lines.select("path", "line_no", text.alias("line"))


def csv_cells(line: Column | str, sep: str = ",") -> Column:
    """Split a delimited line into cells, honouring double quotes, and unquote them."""
    c = F.col(line) if isinstance(line, str) else line
    if sep == ",":
        parts = F.when(c.contains('"'), F.split(c, _CSV_SPLIT)).otherwise(F.split(c, ","))
    else:
        parts = F.split(c, sep)
    return F.transform(parts, lambda x: F.regexp_replace(F.trim(x), '^"|"$', ""))


# ---------------------------------------------------------------------------
# File discovery


def match_candidates(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Name stems that identify a station's files: file prefixes and file-name aliases."""
    st = catalog.select("station", "source", "network").distinct()
    by_prefix = catalog.select(F.lower(F.trim("file_prefix")).alias("key"), "station", "source", "network")
    al = aliases.where(F.col("kind") == "file_name").select(
        F.lower(F.trim("alias")).alias("key"), F.lower(F.trim("station")).alias("_target")
    )
    by_alias = al.join(st.withColumn("_target", F.lower(F.trim("station"))), "_target").drop("_target")
    return by_prefix.unionByName(by_alias).distinct()


def _stem_prefixes(stem: Column) -> Column:
    """The stem's prefixes that end before ``_`` or a space, then the stem, shortest first."""
    cuts = F.filter(F.sequence(F.lit(1), F.length(stem)), lambda i: F.substring(stem, i, 1).isin("_", " "))
    return F.array_distinct(F.concat(F.transform(cuts, lambda i: F.substring(stem, 1, i - 1)), F.array(stem)))


def candidate_maps(catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """One row per network: a map from lower-case name stem to its station.

    The catalogue and its aliases hold a few dozen names per network, so
    each map is small; a stem shared by two stations of one network maps to
    the larger station name, deterministically.
    """
    cand = match_candidates(catalog, aliases)
    per_key = cand.groupBy("network", "key").agg(F.max(F.struct("station", "source", "network")).alias("hit"))
    return per_key.groupBy("network").agg(F.map_from_entries(F.collect_list(F.struct("key", "hit"))).alias("names"))


def match_files(files: DataFrame, maps: DataFrame) -> DataFrame:
    """Add station, kind, channel, network and batch_seq to listed files.

    Row-local apart from two equi-joins with the per-network name maps (the
    file's own network and the shared one), so the same code matches a
    static listing and a stream of arriving files.
    """
    f = files.select(
        *files.columns,
        F.lower(F.regexp_extract("file_name", r"\.([^.]+)$", 1)).alias("ext"),
        F.regexp_replace("file_name", r"\.[^.]+$", "").alias("_stem"),
        folder_network("folder").alias("_net"),
        F.lit("shared").alias("_shared"),
        folder_batch_seq("folder").alias("batch_seq"),
    )
    own = maps.select(F.col("network").alias("_net"), F.col("names").alias("_own"))
    shared = maps.select(F.col("network").alias("_shared"), F.col("names").alias("_sh"))
    j = f.join(own, "_net", "left").join(shared, "_shared", "left")

    def lookup(p: Column) -> Column:
        return F.coalesce(F.try_element_at("_own", p), F.try_element_at("_sh", p))

    hits = F.filter(_stem_prefixes(F.lower("_stem")), lambda p: lookup(p).isNotNull())
    j = j.withColumn("_m", lookup(F.get(hits, F.size(hits) - 1)))
    src, ext, stem = F.col("_m.source"), F.col("ext"), F.lower(F.col("_stem"))
    kind = (
        F.when((src == "rain_gauge") & (ext == "csv") & stem.contains("_cumulated"), F.lit("cumulative"))
        .when((src == "rain_gauge") & (ext == "csv"), F.lit("rain"))
        .when((src == "soil") & (ext == "dat"), F.lit("soil"))
        .when((src == "level") & ext.isin("csv", "xlsx"), F.lit("level"))
        .when((src == "pressure") & (ext == "csv"), F.lit("pressure"))
    )
    channel = F.nullif(F.regexp_extract("_stem", r"^\S+ ([0-9]{4})", 1), F.lit(""))
    return j.select(
        *files.columns,
        "ext",
        "batch_seq",
        F.when(kind.isNotNull(), F.col("_m.station")).alias("station"),
        kind.alias("kind"),
        F.when(kind == "pressure", channel).alias("channel"),
        F.when(kind.isNotNull(), F.col("_m.network")).alias("network"),
    )


def discover_files(files: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Match every listed file to a station and logger kind.

    A file's stem is compared (without case) with the catalogue's file
    prefixes and file-name aliases, as a whole or up to a ``_`` or space;
    the longest match of the file's network (or the shared network) wins.
    """
    return match_files(files.select("path", "folder", "file_name"), candidate_maps(catalog, aliases))


def first_file(matched: DataFrame) -> DataFrame:
    """The first path (plain string order) per trip folder, station, kind and channel."""
    m = matched.where(F.col("kind").isNotNull())
    return m.groupBy("folder", "station", "kind", "channel").agg(
        F.min("path").alias("path"), F.count(F.lit(1)).alias("n_matches")
    )


# ---------------------------------------------------------------------------
# Dialects


def _positions(cells: Column, needle: str) -> Column:
    """0-based positions of header cells containing ``needle``."""
    hits = F.transform(cells, lambda x, i: F.when(x.contains(needle), i))
    return F.filter(hits, lambda x: x.isNotNull())


def substring_positions(cells: Column, columns: dict[str, str]) -> list[Column]:
    """``_i_<name>`` for each wanted column and ``header_ok``: each substring matches exactly one cell."""
    pos = {name: _positions(cells, needle) for name, needle in columns.items()}
    ok = None
    for p in pos.values():
        one = F.size(p) == 1
        ok = one if ok is None else ok & one
    cols = [F.when(F.size(p) == 1, F.get(p, 0)).alias(f"_i_{name}") for name, p in pos.items()]
    return [*cols, F.coalesce(ok, F.lit(False)).alias("header_ok")]


def level_positions(cells: Column) -> list[Column]:
    """``sample`` and ``datetime`` by name (without case and blanks); the three value columns are the first other columns."""
    names = F.transform(cells, lambda x: F.lower(F.replace(x, F.lit(" "), F.lit(""))))
    rest = F.filter(F.transform(names, lambda x, i: F.when(~x.isin("sample", "datetime"), i)), lambda x: x.isNotNull())
    ok = (F.array_position(names, "sample") > 0) & (F.array_position(names, "datetime") > 0) & (F.size(rest) >= 3)
    cols = [(F.array_position(names, "datetime") - 1).alias("_i_ts")]
    cols += [F.get(rest, i).alias(f"_i_{p}") for i, p in enumerate(LEVEL_PARAMETERS)]
    return [*cols, F.coalesce(ok, F.lit(False)).alias("header_ok")]


class Dialect:
    """How one logger kind lays out its export: header line, first data line, columns, time format."""

    def __init__(self, kind: str, header_line: int, first_line: int, parameters: Sequence[str], formats: Sequence[str],
                 strict_time: bool, columns: dict[str, str] | None = None):
        self.kind, self.header_line, self.first_line = kind, header_line, first_line
        self.parameters, self.formats, self.strict_time, self.columns = tuple(parameters), tuple(formats), strict_time, columns

    def positions(self, cells: Column) -> list[Column]:
        """Header position columns computed from the header's cells."""
        if self.columns is None:
            return level_positions(cells)
        return substring_positions(cells, self.columns)

    def time_text(self, cells: Column) -> Column:
        return F.get(cells, F.col("_i_ts"))

    def parse_time(self, text: Column) -> Column:
        return first_parsed(text, self.formats)

    def values(self, cells: Column) -> list[Column]:
        raw = [F.get(cells, F.col(f"_i_{p}")) for p in self.parameters]
        return [*[plain_number(r).alias(p) for r, p in zip(raw, self.parameters)], F.array(*raw).alias("raw_cells")]


RAIN = Dialect("rain", 2, 3, ("Temperature", "Precipitation"), RAIN_FORMATS, False, RAIN_COLUMNS)
SOIL = Dialect("soil", 2, 5, ("VWC", "EC", "Temp"), (SOIL_FORMAT,), True, SOIL_COLUMNS)
LEVEL = Dialect("level", 1, 2, LEVEL_PARAMETERS, (LEVEL_FORMAT,), True, None)


def data_lines(lines: DataFrame, first_line: int) -> DataFrame:
    return lines.where((F.col("line_no") >= first_line) & (F.trim("line") != ""))


def header_cells(lines: DataFrame, line_no: int, sep: str = ",") -> DataFrame:
    return lines.where(F.col("line_no") == line_no).select("path", csv_cells("line", sep).alias("cells"))


def _of_own_dialect(choose: Callable[[Dialect], Column]) -> Column:
    """What ``choose`` gives for the dialect of the row's ``kind``; null for pressure files, which have no header."""
    expr = F
    for d in (RAIN, SOIL, LEVEL):
        expr = expr.when(F.col("kind") == d.kind, choose(d))
    return expr


def header_places(lines: DataFrame) -> DataFrame:
    """``path``, ``places`` (of time and values among the cells) and ``header_ok`` of every file with a header line.

    ``lines`` carry their file's ``kind``.
    """

    def judged(d: Dialect) -> Column:
        *places, ok = d.positions(F.col("cells"))
        return F.struct(F.array(*[p.cast("int") for p in places]).alias("places"), ok.alias("header_ok"))

    heads = lines.where(F.col("line_no") == _of_own_dialect(lambda d: F.lit(d.header_line))).withColumn("cells", csv_cells("line"))
    return heads.select("path", _of_own_dialect(judged).alias("_judged")).select("path", "_judged.*")


def header_verdicts(lines: DataFrame, matched: DataFrame) -> DataFrame:
    """``path``, ``header_ok`` of every matched file with a header line (pressure files have none)."""
    return header_places(lines.join(matched.select("path", "kind"), "path")).select("path", "header_ok")


def parse_exports(lines: DataFrame, matched: DataFrame, kinds: Sequence[str] = KINDS) -> DataFrame:
    """Every data line of the matched files of ``kinds``, parsed by its file's dialect in one pass.

    Besides the file's columns and ``header_ok`` a row has the time's text and
    value, the measurement cells as ``raw_cells`` and as ``numbers``, in the
    order of the dialect's parameters.
    """
    files = matched.where(F.col("kind").isin(list(kinds))).select("path", "station", "kind", "channel", "batch_seq")
    own = lines.join(files, "path")
    pressure = F.col("kind") == "pressure"
    first_line = F.coalesce(_of_own_dialect(lambda d: F.lit(d.first_line)), F.lit(1))
    data = own.where((F.col("line_no") >= first_line) & (F.trim("line") != "")).join(header_places(own), "path", "left")
    data = data.withColumns(
        {
            "cells": F.when(pressure, F.split("line", ";")).otherwise(csv_cells("line")),
            "places": F.when(pressure, F.array(F.lit(0), F.lit(2))).otherwise(F.col("places")),
            "header_ok": pressure | F.coalesce("header_ok", F.lit(False)),
        }
    )
    day_and_time = F.trim(F.concat_ws(" ", F.get("cells", F.lit(0)), F.get("cells", F.lit(1))))
    data = data.withColumn("t_text", F.when(pressure, day_and_time).otherwise(F.get("cells", F.get("places", F.lit(0)))))
    raw = [F.get("cells", F.get("places", F.lit(i))) for i in (1, 2, 3)]
    n_values = F.coalesce(_of_own_dialect(lambda d: F.lit(len(d.parameters))), F.lit(1))
    return data.select(
        *files.columns,
        "line_no",
        "header_ok",
        "t_text",
        F.when(pressure, parse_timestamp("t_text", PRESSURE_FORMAT))
        .otherwise(_of_own_dialect(lambda d: d.parse_time(F.col("t_text"))))
        .alias("ts"),
        F.array(*[plain_number(r) for r in raw]).alias("numbers"),
        F.slice(F.array(*raw), 1, n_values).alias("raw_cells"),
    )


def rows_of(d: Dialect, parsed: DataFrame) -> DataFrame:
    """The parsed rows of one dialect, with a column for each of its parameters."""
    values = [F.get("numbers", F.lit(i)).alias(p) for i, p in enumerate(d.parameters)]
    columns = ("path", "station", "batch_seq", "line_no", "header_ok", "t_text", "ts")
    return parsed.where(F.col("kind") == d.kind).select(*columns, *values, "raw_cells")


def pressure_rows(parsed: DataFrame, catalog: DataFrame) -> DataFrame:
    """The parsed rows of pressure files; the catalogue's channel code of the station names the parameter."""
    channels = catalog.where(F.col("source") == "pressure").select("station", "channel", "parameter").distinct()
    return (
        parsed.where(F.col("kind") == "pressure")
        .join(channels, ["station", "channel"], "left")
        .select("path", "station", "parameter", "batch_seq", "line_no", "header_ok", "t_text", "ts", F.get("numbers", F.lit(0)).alias("value"), "raw_cells")
    )


def parse_lines(d: Dialect, with_positions: DataFrame) -> DataFrame:
    """Parse data lines that already carry their file's header position columns."""
    j = with_positions.withColumn("cells", csv_cells("line")).withColumn("header_ok", F.coalesce("header_ok", F.lit(False)))
    t_text = d.time_text(F.col("cells"))
    return j.select(
        "path", "station", "batch_seq", "line_no", "header_ok",
        t_text.alias("t_text"), d.parse_time(t_text).alias("ts"), *d.values(F.col("cells")),
    )


def pressure_columns(drop_marker: bool = True) -> tuple[Column | None, list[Column]]:
    """Filter and columns that parse one ``date;time;value`` pressure line."""
    cells = F.split("line", ";")
    t_text = F.trim(F.concat_ws(" ", F.get(cells, 0), F.get(cells, 1)))
    raw = F.get(cells, 2)
    keep = ~F.coalesce(raw == F.lit(NO_READING), F.lit(False)) if drop_marker else None
    cols = [
        F.lit(True).alias("header_ok"),
        t_text.alias("t_text"),
        parse_timestamp(t_text, PRESSURE_FORMAT).alias("ts"),
        plain_number(raw).alias("value"),
        F.array(raw).alias("raw_cells"),
    ]
    return keep, cols


def time_rejects(parsed: DataFrame) -> DataFrame:
    """Paths holding a non-blank time that does not parse (the whole file is rejected)."""
    bad = parsed.where(F.col("ts").isNull() & F.coalesce(F.trim("t_text") != "", F.lit(False)))
    return bad.select("path").distinct()


def accept_files(parsed: DataFrame, strict_time: bool) -> DataFrame:
    """Rows of files with a usable header (and, if strict, only parseable times); null times dropped."""
    ok = parsed.where(F.col("header_ok"))
    if strict_time:
        ok = ok.join(time_rejects(parsed), "path", "left_anti")
    return ok.where(F.col("ts").isNotNull())


def to_long(wide: DataFrame, source: str, parameters: Sequence[str]) -> DataFrame:
    """Unpivot wide rows into the arrival-shaped long table (nulls kept)."""
    long = wide.unpivot(
        ["path", "station", "batch_seq", "line_no", "ts"], list(parameters), "parameter", "value"
    )
    return long.select(
        F.lit(source).alias("source"),
        "station",
        "parameter",
        "ts",
        F.col("value").cast("double").alias("value"),
        F.lit(None).cast("string").alias("warning"),
        F.col("batch_seq").cast("bigint").alias("batch_seq"),
        F.col("path").alias("file"),
        F.col("line_no").cast("bigint").alias("row_seq"),
    )


def tip_factors(rain_long: DataFrame, tip: float = TIP_MM) -> DataFrame:
    """Per file, the second most frequent precipitation value and the tip factor.

    Values are rounded to 6 decimals; ties rank the smaller value first. A
    file whose runner-up value exists and is not the tip size recorded 1 mm
    tips and gets factor ``tip``. A file without any value has no distinct
    values and factor 1.
    """
    p = rain_long.where(F.col("parameter") == "Precipitation")
    counts = p.groupBy("station", "file", F.round("value", 6).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    ranked = counts.groupBy("station", "file").agg(
        F.array_sort(F.collect_list(F.when(F.col("v").isNotNull(), F.struct((-F.col("c")).alias("nc"), F.col("v"))))).alias("_r"),
    )
    second = F.get(F.col("_r"), 1)["v"]
    return ranked.select(
        "station",
        "file",
        F.size("_r").cast("bigint").alias("distinct_values"),
        second.alias("second"),
        F.when(second.isNotNull() & (second != F.lit(tip)), F.lit(tip)).otherwise(F.lit(1.0)).alias("factor"),
    )


def rescale_tips(rain_long: DataFrame, factors: DataFrame, overrides: DataFrame | None = None) -> DataFrame:
    """Multiply precipitation of 1 mm tip files by their factor.

    ``overrides`` (``file``, ``factor``) replaces the detected factor of the
    files it names, for gauges whose tip size the rule gets wrong.
    """
    if overrides is not None:
        o = overrides.select("file", F.col("factor").alias("_override"))
        factors = factors.join(o, "file", "full").select(
            "file", F.coalesce("_override", "factor").alias("factor")
        )
    j = rain_long.join(factors.select("file", "factor"), "file", "left")
    v = F.when(F.col("parameter") == "Precipitation", F.col("value") * F.coalesce("factor", F.lit(1.0))).otherwise(
        F.col("value")
    )
    return j.withColumn("value", v).select(*rain_long.columns)
