"""Streaming views equal their batch answers, also after a restart."""

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.errors import StreamingQueryException

from loggerlake.schema import FIELD_NOTE_SCHEMA, OBSERVATION_SCHEMA
from loggerlake.streaming import jobs as S
from loggerlake.streaming.ingest import parse_export_files
from tests.support import assert_same

CASES = [
    (S.streaming_hourly_precipitation, S.STREAMING_HOURLY_PRECIPITATION_SQL),
    (S.streaming_latest_reading, S.STREAMING_LATEST_READING_SQL),
    (S.streaming_gap_alerts, S.STREAMING_GAP_ALERTS_SQL),
    (S.streaming_masked_rain, S.STREAMING_MASKED_RAIN_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_view_matches_batch_answer_and_survives_restart(spark, root, job, sql):
    first = job(spark, root).toPandas()
    assert_same(job(spark, root), sql, root)
    again = job(spark, root).toPandas()
    assert len(first) == len(again)


def test_late_rows_update_the_view(spark):
    """Rows arriving in a later file correct the hourly total of an old hour."""
    folder = tempfile.mkdtemp(prefix="late-")
    log = os.path.join(folder, "observations.parquet")
    t0 = dt.datetime(2021, 5, 1, 10, 0)
    # Made-up readings: the second file re-delivers 10:00 with a corrected value and adds 10:05.
    first = [("rain_gauge", "G", "Precipitation", t0, 0.2, None, 20210501, "a.csv", 3)]
    second = [
        ("rain_gauge", "G", "Precipitation", t0, 0.4, None, 20210601, "b.csv", 3),
        ("rain_gauge", "G", "Precipitation", t0 + dt.timedelta(minutes=5), 0.2, None, 20210601, "b.csv", 4),
    ]
    spark.createDataFrame(first, OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    v1 = S.streaming_hourly_precipitation(spark, folder).collect()
    assert [(r["total"], r["readings"]) for r in v1] == [(0.2, 1)]
    spark.createDataFrame(second, OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    v2 = S.streaming_hourly_precipitation(spark, folder).collect()
    assert [(round(r["total"], 6), r["readings"]) for r in v2] == [(0.6, 2)]


def test_late_notes_withdraw_readings(spark, scratch_dir):
    """Made-up readings and notes: notes arrive after, before and twice; an open and a reversed one are among them."""
    t0 = dt.datetime(2021, 5, 1, 10, 0)
    hour = dt.timedelta(hours=1)
    rain = [("rain_gauge", "G", "Precipitation", t0 + k * hour, 1.0, None, 20210501, "a.csv", k) for k in range(20)]

    def append(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(os.path.join(scratch_dir, name))

    def days():
        return [(r["total"], r["readings"], r["masked"]) for r in S.streaming_masked_rain(spark, scratch_dir).orderBy("day").collect()]

    append("observations.parquet", rain[:10], OBSERVATION_SCHEMA)
    append("field_notes.parquet", [(1, "G", None, t0, t0 - hour, "mask")], FIELD_NOTE_SCHEMA)
    assert days() == days() == [(10.0, 10, 0)]
    late = [(n, "G", "Precipitation", t0, t0 + 2 * hour, "mask") for n in (2, 3)]
    append("field_notes.parquet", [*late, (4, "G", None, t0 + 16 * hour, None, "mask"), (5, "G", "Temperature", t0, None, "mask")], FIELD_NOTE_SCHEMA)
    assert days() == [(8.0, 8, 2)]
    append("observations.parquet", rain[10:] + rain[:3], OBSERVATION_SCHEMA)
    assert days() == [(12.0, 12, 2), (2.0, 2, 4)]


def _log_of_files(spark, folder, files):
    """A made-up log of pressure readings: one file for each list of minutes after midnight."""
    log = os.path.join(folder, "observations.parquet")
    t0 = dt.datetime(2021, 5, 1)
    for n, minutes in enumerate(files, 1):
        rows = [("pressure", "P", "wl", t0 + dt.timedelta(minutes=m), float(n), None, 20210500 + n, f"{n}.csv", m) for m in minutes]
        spark.createDataFrame(rows, OBSERVATION_SCHEMA).coalesce(1).write.mode("append").parquet(log)
    return S.observation_stream(spark, folder, files_per_trigger=1)


def test_late_rows_close_gaps(spark, scratch_dir):
    """Exactly an hour is no gap; a late file fills one gap and leaves the one across midnight."""
    stream = _log_of_files(spark, scratch_dir, [[0, 60, 240, 1430, 1560], [120, 180], [60, 1400]])
    spans = S.reduce_to_end(stream, S.covered_spans, f"{scratch_dir}/job")
    gaps = S.gaps_between(spans).orderBy("gap_start").collect()
    assert [g["seconds"] for g in gaps] == [(1400 - 240) * 60, (1560 - 1430) * 60]


def test_run_stopped_between_micro_batches_resumes(spark, scratch_dir):
    """A run that fails on its second micro-batch continues there, and a repeated write counts once."""
    stream = _log_of_files(spark, scratch_dir, [[0, 5], [5, 10], [15]])
    calls = []

    def failing(batch):
        calls.append(batch)
        if len(calls) == 3:  # the first call only asks for the schema
            raise RuntimeError("stopped")
        return S.latest_readings(batch)

    with pytest.raises(StreamingQueryException):
        S.reduce_to_end(stream, failing, f"{scratch_dir}/job")
    facts = S.reduce_to_end(stream, S.latest_readings, f"{scratch_dir}/job")
    assert sorted(r["last"]["value"] for r in facts.collect()) == [1.0, 2.0, 3.0]
    rain = spark.createDataFrame([("G", dt.datetime(2021, 5, 1), (1, "a", 1, 0.2))] * 2, "station string, ts timestamp, last struct<batch_seq:bigint,file:string,row_seq:bigint,value:double>")
    assert [(r["total"], r["readings"]) for r in S.hourly_totals(rain).collect()] == [(0.2, 1)]


def test_time_to_parse_an_export_grows_with_its_lines_only(spark):
    """Two made-up exports of a level logger; the second is rejected for a malformed time on its last line."""
    n = 12_000
    lines = [f"{i},{1 + i // 1440}/5/2021 {i // 60 % 24}:{i % 60}:0,5.5,6.5,{i}" for i in range(n)]
    good = "\n".join(["Sample,Date Time,Water,Logger,Height", *lines])
    files = [("data-BB0/2021/05_20_21", name, text) for name, text in (("WL_Made.csv", good), ("WL_Made_2.csv", f"{good}\n0,no time,1,1,1"))]
    exports = spark.createDataFrame([(f"{folder}/{name}", folder, name, text) for folder, name, text in files], "path string, folder string, file_name string, text string")
    catalog = spark.createDataFrame([("level", "Made", "BB0", "WL_Made", "water_height", None)], "source string, station string, network string, file_prefix string, parameter string, channel string")
    aliases = spark.createDataFrame([], "alias string, kind string, station string")
    began = time.monotonic()
    found = parse_export_files(exports, catalog, aliases).groupBy("file", "parameter").count().collect()
    assert {tuple(r) for r in found} == {("data-BB0/2021/05_20_21/WL_Made.csv", p, n) for p in ("water_temp", "logger_temp", "water_height")}
    assert time.monotonic() - began < 60
