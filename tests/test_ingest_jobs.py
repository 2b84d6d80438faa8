"""Export discovery, dialect parsing and ingest laws."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from loggerlake.plans import ingest_jobs as J
from loggerlake.sources import exports as X
from tests.support import assert_same

CASES = [
    (J.counter_resets, J.COUNTER_RESETS_SQL),
    (J.cumulative_to_interval, J.CUMULATIVE_TO_INTERVAL_SQL),
    (J.tip_scale_audit, J.TIP_SCALE_AUDIT_SQL),
    (J.discover_files, J.DISCOVER_FILES_SQL),
    (J.first_file, J.FIRST_FILE_SQL),
    (J.ingest_pressure, J.INGEST_PRESSURE_SQL),
    (J.ingest_soil, J.INGEST_SOIL_SQL),
    (J.ingest_level, J.INGEST_LEVEL_SQL),
    (J.ingest_rain_gauge, J.INGEST_RAIN_GAUGE_SQL),
    (J.timestamp_format_audit, J.TIMESTAMP_FORMAT_AUDIT_SQL),
    (J.export_archive_csv, J.EXPORT_ARCHIVE_CSV_SQL),
    (J.convert_cumulative_exports, J.CONVERT_CUMULATIVE_EXPORTS_SQL),
    (J.ingest_cumulative_rain, J.INGEST_CUMULATIVE_RAIN_SQL),
    (J.ingest_all_sources, J.INGEST_ALL_SOURCES_SQL),
    (J.value_token_audit, J.VALUE_TOKEN_AUDIT_SQL),
    (J.ingest_report, J.INGEST_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


CATALOG = (
    "series_name string, source string, station string, parameter string, file_prefix string, channel string, "
    "network string, interval_s bigint"
)


def _catalog(spark):
    # Made-up stations for the test.
    rows = [
        ("Hofwald-N1_Precipitation", "rain_gauge", "Hofwald-N1", "Precipitation", "Hofwald", None, "N1", 300),
        ("Hofwald-N1_Temperature", "rain_gauge", "Hofwald-N1", "Temperature", "Hofwald", None, "N1", 300),
        ("Moos-N1_Table1_VWC", "soil", "Moos-N1_Table1", "VWC", "Moos_Table1", None, "N1", 600),
        ("Bach-N1 WL_water_height", "level", "Bach-N1 WL", "water_height", "WL_Bach", None, "N1", 600),
        ("Quelle_wl", "pressure", "Quelle", "wl", "0000000042", "0001", "shared", 4),
        ("Quelle_temp", "pressure", "Quelle", "temp", "0000000042", "0002", "shared", 4),
        ("Hofwald-N2_Precipitation", "rain_gauge", "Hofwald-N2", "Precipitation", "Hofwald2", None, "N2", 300),
    ]
    return spark.createDataFrame(rows, CATALOG)


def test_discover_files_matches_names_aliases_and_kinds(spark):
    aliases = spark.createDataFrame(
        [("hof", " hofwald-n1", "file_name"), ("hof", "Hofwald-N2", "file_name"), ("x", "Hofwald-N1", "old_name")],
        "alias string, station string, kind string",
    )
    # Made-up file names covering each logger kind and stray files.
    names = [
        "Hofwald.csv", "hofwald_Cumulated.csv", "HOF.csv", "Moos_Table1.dat", "WL_Bach_210101.CSV", "WL_Bach_210101.xlsx",
        "0000000042 0002_20210101.csv", "Thumbs.db", "Notiz 01.01.2021.txt", "Hofwald_empty.csv", "Unbekannt.csv",
    ]
    folder = "data-N1/2021/01_05_21"
    files = spark.createDataFrame([(f"{folder}/{n}", folder, n) for n in names], "path string, folder string, file_name string")
    got = {r["path"].split("/")[-1]: r for r in X.discover_files(files, _catalog(spark), aliases).collect()}
    assert got["Hofwald.csv"]["station"] == "Hofwald-N1" and got["Hofwald.csv"]["kind"] == "rain"
    assert got["hofwald_Cumulated.csv"]["kind"] == "cumulative"
    # The alias text exists in two networks; the folder's network decides.
    assert got["HOF.csv"]["station"] == "Hofwald-N1"
    assert got["Moos_Table1.dat"]["kind"] == "soil"
    assert got["WL_Bach_210101.CSV"]["kind"] == "level" and got["WL_Bach_210101.xlsx"]["kind"] == "level"
    p = got["0000000042 0002_20210101.csv"]
    assert (p["station"], p["kind"], p["channel"]) == ("Quelle", "pressure", "0002")
    assert got["Thumbs.db"]["station"] is None and got["Notiz 01.01.2021.txt"]["kind"] is None
    assert got["Hofwald_empty.csv"]["kind"] == "rain"
    assert got["Unbekannt.csv"]["station"] is None
    assert {r["batch_seq"] for r in got.values()} == {20210105}


def _lines(spark, path, lines):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(lines)], "path string, line_no long, line string")


def test_rain_parse_formats_tokens_and_header(spark):
    folder = "data-N1/2021/07_10_21"
    files = spark.createDataFrame(
        [(f"{folder}/Hofwald.csv", folder, "Hofwald.csv"), (f"{folder}/Hofwald_1.csv", folder, "Hofwald_1.csv")],
        "path string, folder string, file_name string",
    )
    aliases = spark.createDataFrame([], "alias string, station string, kind string")
    matched = X.discover_files(files, _catalog(spark), aliases)
    # Made-up export lines: three time formats, a byte-order mark, a carriage return and junk cells.
    good = [
        '﻿"Plot Title: gauge"',
        '"#","Date Time, GMT+00:00","Temp, °C","Niederschlag, mm"\r',
        "1,07/09/21 01:00:00 PM,18.5,0.0",
        "2,07/09/2021 13:05,18.4,0.2",
        "3,09/07/21 13:10:00,18.2,0.0",
        "4,07/09/21 01:15:00 PM,,0.0",
        "5,not a time,1,1",
        "6,07/09/21 01:20:00 PM,err,0,2",
        "",
    ]
    # A second temperature column makes the header ambiguous.
    bad = ['"t"', '"#","Date Time","Temp","Temp Max","Niederschlag"', "1,07/09/21 01:00:00 PM,1,2,0"]
    lines = X.clean_lines(_lines(spark, f"{folder}/Hofwald.csv", good).unionByName(_lines(spark, f"{folder}/Hofwald_1.csv", bad)))
    wide = X.rows_of(X.RAIN, X.parse_exports(lines, matched))
    ok = X.accept_files(wide, strict_time=False).orderBy("line_no").collect()
    assert [r["path"].endswith("Hofwald.csv") for r in ok] == [True] * 5
    assert [r["ts"] for r in ok] == [
        dt.datetime(2021, 7, 9, 13, 0), dt.datetime(2021, 7, 9, 13, 5), dt.datetime(2021, 7, 9, 13, 10),
        dt.datetime(2021, 7, 9, 13, 15), dt.datetime(2021, 7, 9, 13, 20),
    ]
    assert [r["Temperature"] for r in ok] == [18.5, 18.4, 18.2, None, None]
    assert [r["Precipitation"] for r in ok] == [0.0, 0.2, 0.0, 0.0, 0.0]
    assert wide.where(F.col("path").endswith("_1.csv")).select(F.bool_or("header_ok")).first()[0] is False


def test_tip_factor_rescales_one_mm_files(spark):
    rows = [("g", "f1", "Precipitation", v) for v in [0.0] * 5 + [1.0] * 3 + [2.0]]
    rows += [("g", "f2", "Precipitation", v) for v in [0.0] * 5 + [0.2] * 3 + [0.4]]
    rows += [("g", "f3", "Precipitation", 0.0)]
    df = spark.createDataFrame(rows, "station string, file string, parameter string, value double")
    got = {r["file"]: (r["second"], r["factor"]) for r in X.tip_factors(df).collect()}
    assert got == {"f1": (1.0, 0.2), "f2": (0.2, 1.0), "f3": (None, 1.0)}


def test_all_sources_equals_the_four_ingests(spark, small_root):
    one = J.ingest_all_sources(spark, small_root)
    parts = [J.ingest_rain_gauge, J.ingest_pressure, J.ingest_soil, J.ingest_level]
    union = parts[0](spark, small_root)
    for p in parts[1:]:
        union = union.unionByName(p(spark, small_root))
    assert sorted(one.collect()) == sorted(union.collect())


def test_ingest_key_is_unique(spark, root):
    df = J.ingest_all_sources(spark, root)
    assert df.count() == df.select("source", "station", "parameter", "ts").distinct().count()


def test_pressure_marker_line_with_bad_time_rejects_file(spark):
    folder = "data-N1/2021/07_10_21"
    name = "0000000042 0001_20210710.csv"
    files = spark.createDataFrame([(f"{folder}/{name}", folder, name)], "path string, folder string, file_name string")
    aliases = spark.createDataFrame([], "alias string, station string, kind string")
    cat = _catalog(spark)
    matched = X.discover_files(files, cat, aliases)
    # Made-up channel file: the marker line also carries a malformed time.
    lines = X.clean_lines(_lines(spark, f"{folder}/{name}", ["01.07.2021;10:00;0.1", "01.07.2021;xx;---", "01.07.2021;10:30;0.2"]))
    parsed = X.pressure_rows(X.parse_exports(lines, matched), cat)
    assert X.accept_files(parsed, strict_time=True).count() == 0
