"""Excel workbooks (.xlsx) of water level loggers.

Spark has no Excel source, so workbooks are read as binary files and each
one is opened inside a ``mapInArrow`` task with the standard library: the
first sheet gives one row of cell texts per sheet row. From there the ordinary
level dialect takes over, with the workbook's own header and first data row
and with time cells that may be Excel serial day numbers.
"""

from __future__ import annotations

import io
import posixpath
import re
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlake.sources import exports as X

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Days between Excel's day 0 (1899-12-30) and 1970-01-01.
EXCEL_EPOCH_DAYS = 25569
# Rows of a logger workbook: the header, then data after two unit rows.
XLSX_HEADER_ROW = 10
XLSX_FIRST_ROW = 13


def _column_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ElementTree.fromstring(z.read("xl/workbook.xml"))
    first = wb.find("m:sheets/m:sheet", _NS)
    rels = ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels"))
    target = next(r.get("Target") for r in rels if r.get("Id") == first.get(_REL))
    return target.lstrip("/") if target.startswith("/") else posixpath.normpath(posixpath.join("xl", target))


def sheet_rows(content: bytes) -> list[tuple[int, list[str]]]:
    """(row number, cell texts) for every row of the first sheet."""
    with zipfile.ZipFile(io.BytesIO(content)) as z:
        shared: list[str] = []
        if "xl/sharedStrings.xml" in z.namelist():
            sst = ElementTree.fromstring(z.read("xl/sharedStrings.xml"))
            shared = ["".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")) for si in sst.findall("m:si", _NS)]
        sheet = ElementTree.fromstring(z.read(_first_sheet(z)))
    out = []
    for row in sheet.iterfind("m:sheetData/m:row", _NS):
        cells: dict[int, str] = {}
        for c in row.iterfind("m:c", _NS):
            kind = c.get("t")
            if kind == "inlineStr":
                text = "".join(t.text or "" for t in c.iter(f"{{{_NS['m']}}}t"))
            else:
                v = c.find("m:v", _NS)
                text = "" if v is None or v.text is None else v.text
                if kind == "s" and text:
                    text = shared[int(text)]
            cells[_column_index(c.get("r"))] = text
        width = max(cells) + 1 if cells else 0
        out.append((int(row.get("r")), [cells.get(i, "") for i in range(width)]))
    return out


def _rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path").to_pylist(), batch.column("content").to_pylist()):
            try:
                rows = sheet_rows(content)
            except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, StopIteration, AttributeError):
                rows = []
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([path] * len(rows), pa.string()),
                    pa.array([n for n, _ in rows], pa.int64()),
                    pa.array([cells for _, cells in rows], pa.list_(pa.string())),
                ],
                ["path", "line_no", "cells"],
            )


def workbook_files(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` (relative to ``folder``) and ``content`` of every .xlsx below it."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select(F.url_decode(F.regexp_replace("path", r"\+", "%2B")).alias("path"), "content")
    )
    root = folder.rstrip("/").split("://")[-1].lstrip("/")
    rel = F.regexp_extract("path", "^(?:file:)?/*" + re.escape(root).replace("\\/", "/") + "/(.*)$", 1)
    return files.select(rel.alias("path"), "content")


def workbook_rows(workbooks: DataFrame) -> DataFrame:
    """Sheet rows of workbooks (``path``, ``content``) as ``path``, ``line_no``, ``cells``; unreadable ones give none."""
    return workbooks.select("path", "content").mapInArrow(_rows_of, "path string, line_no long, cells array<string>")


class WorkbookLevel(X.Dialect):
    """The level dialect as laid out in workbooks; time cells may be Excel serial days."""

    def parse_time(self, text: Column) -> Column:
        serial = X.plain_number(text)
        from_serial = F.timestamp_seconds(F.round((serial - F.lit(EXCEL_EPOCH_DAYS)) * F.lit(86400)).cast("bigint"))
        return F.when(serial.isNotNull(), from_serial).otherwise(super().parse_time(text))


LEVEL_XLSX = WorkbookLevel("level", XLSX_HEADER_ROW, XLSX_FIRST_ROW, X.LEVEL_PARAMETERS, X.LEVEL.formats, True, None)


def workbook_listing(rows: DataFrame) -> DataFrame:
    """A file listing (path, folder, file_name) for the workbooks found."""
    paths = rows.select("path").distinct()
    return paths.select(
        "path",
        F.regexp_extract("path", r"^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
    )


def parse_level_workbooks(rows: DataFrame, catalog: DataFrame, aliases: DataFrame) -> DataFrame:
    """Accepted level rows of workbooks, in the arrival-shaped long table."""
    d = LEVEL_XLSX
    matched = X.discover_files(workbook_listing(rows), catalog, aliases).where(F.col("kind") == d.kind)
    header = rows.where(F.col("line_no") == d.header_line).select("path", *d.positions(F.col("cells")))
    data = rows.where((F.col("line_no") >= d.first_line) & F.exists("cells", lambda c: F.trim(c) != ""))
    placed = data.join(matched.select("path", "station", "batch_seq"), "path").join(header, "path")
    time = d.time_text(F.col("cells"))
    parsed = placed.select(
        "path", "station", "batch_seq", "line_no", "header_ok", time.alias("t_text"), d.parse_time(time).alias("ts"), *d.values(F.col("cells"))
    )
    return X.to_long(X.accept_files(parsed, strict_time=True), "level", X.LEVEL_PARAMETERS)
