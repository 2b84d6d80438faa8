"""The stored archive: partitioned writes, touched-partition upserts, CSV exports."""

import glob
import os
import re
import tempfile

from pyspark.sql import functions as F

from loggerlake.plans import analytics_jobs as A
from loggerlake.plans import archive_jobs as J
from loggerlake.plans import ingest_jobs as I

COLS = ["source", "station", "parameter", "ts", "value", "warning"]


def _files(path):
    out = {}
    for f in glob.glob(os.path.join(path, "source=*", "month=*", "*.parquet")):
        st = os.stat(f)
        out[f] = (st.st_size, st.st_mtime_ns)
    return out


def test_stored_merge_reads_back_as_the_merge(spark, small_root):
    path = os.path.join(tempfile.mkdtemp(prefix="arch-"), "archive")
    back = J.merge_observations_to(spark, small_root, path).select(*COLS)
    assert sorted(back.collect()) == sorted(J.merge_observations(spark, small_root).collect())
    assert all(d.startswith("month=") for d in os.listdir(glob.glob(os.path.join(path, "source=*"))[0]))


def test_upsert_rewrites_only_touched_partitions(spark, small_root):
    path = os.path.join(tempfile.mkdtemp(prefix="arch-"), "archive")
    J.store_archive_table(spark, small_root, path)
    before = _files(path)
    got = J.upsert_latest_batch_to(spark, small_root, path).select(*COLS)
    after = _files(path)
    assert sorted(got.collect()) == sorted(J.upsert_archive_partitions(spark, small_root).collect())
    batch = J.latest_batch(spark.read.parquet(os.path.join(small_root, "observations.parquet"))).where("ts is not null")
    touched = {
        f"source={r[0]}/month={r[1]}" for r in batch.select("source", F.date_format("ts", "yyyy-MM")).distinct().collect()
    }
    unchanged = {f: v for f, v in before.items() if not any(t in f for t in touched)}
    assert unchanged and all(after.get(f) == v for f, v in unchanged.items())
    assert any(t in f for f in after for t in touched)


def _lines(path):
    with open(path, encoding="utf-8", newline="") as f:
        return f.read().splitlines()


def test_every_series_is_one_csv(spark, small_root):
    out = os.path.join(tempfile.mkdtemp(prefix="csv-"), "series")
    rows = I.export_archive_csv_to(spark, small_root, out)
    names = {r[0] for r in rows.select("series_name").distinct().collect()}
    assert {f for f in os.listdir(out) if not f.startswith((".", "_"))} == {f"{n}.csv" for n in names}
    n_rows = 0
    for name in names:
        lines = _lines(os.path.join(out, f"{name}.csv"))
        assert lines[0] == "DateTimeUTC,DataValue,Warning"
        times = [line.split(",")[0] for line in lines[1:]]
        assert times == sorted(times)
        n_rows += len(times)
    assert n_rows == rows.count()


def test_every_cumulative_export_becomes_a_rain_gauge_export(spark, small_root):
    from loggerlake.sources import exports as X

    out = os.path.join(tempfile.mkdtemp(prefix="conv-"), "rain")
    df = I.convert_cumulative_exports_to(spark, small_root, out)
    sources = [r[0] for r in df.select("path").distinct().collect()]
    assert sources
    for source in sources:
        lines = _lines(os.path.join(out, source.replace("_Cumulated.csv", ".csv")))
        assert len(lines) == 2 + df.where(F.col("path") == source).count()
        assert re.fullmatch(r"1,[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2},[^,]*,[^,]+", lines[2])
    # the rain gauge reader takes the last of these files as it is
    read = spark.createDataFrame([(source, i + 1, line) for i, line in enumerate(lines)], "path string, line_no long, line string")
    matched = spark.createDataFrame([(source, "g", "rain", None, 20210101, "csv")], "path string, station string, kind string, channel string, batch_seq long, ext string")
    back = X.rows_of(X.RAIN, X.parse_exports(read, matched)).where("header_ok").select("ts", "Precipitation", "Temperature")
    want = df.where(F.col("path") == source).select("ts", "precipitation", "temperature")
    assert sorted(back.collect(), key=str) == sorted(want.collect(), key=str)


def test_published_series_are_partitioned_by_source(spark, small_root):
    pub = os.path.join(tempfile.mkdtemp(prefix="pub-"), "published")
    A.publish_clean_series_to(spark, small_root, pub)
    assert {os.path.basename(p) for p in glob.glob(os.path.join(pub, "source=*"))} <= {
        "source=rain_gauge", "source=pressure", "source=soil", "source=level"
    }


def test_ingest_into_stored_archive_equals_ingest(spark, small_root):
    path = os.path.join(tempfile.mkdtemp(prefix="arch-"), "archive")
    got = I.ingest_all_sources_to(spark, small_root, path).select(*COLS)
    assert sorted(got.collect()) == sorted(I.ingest_all_sources(spark, small_root).collect())


def test_ingesting_the_same_trips_twice_changes_nothing(spark, small_root):
    path = os.path.join(tempfile.mkdtemp(prefix="arch-"), "archive")
    first = sorted(I.ingest_all_sources_to(spark, small_root, path).select(*COLS).collect())
    again = sorted(I.ingest_all_sources_to(spark, small_root, path).select(*COLS).collect())
    assert first == again
