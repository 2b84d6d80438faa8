"""Quality checks and corrections of archived series and the ingest log.

Per-row lookups of field-log ranges join each reading to the ranges of its
station gathered into one array (one row per station), so overlapping
ranges can never multiply readings and the archive is scanned once.
Ordered checks run on day buckets through :mod:`loggerlake.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loggerlake.functions.labels import clean_warning, join_labels, normalize_label
from loggerlake.operators.sequence import running_total, runs, with_neighbours, with_previous
from loggerlake.schema import KEY, NETWORK_SPAN, ORDER, SOURCE_PARAMETERS
from loggerlake.session import ensure_rdd_checkpoint_dir, new_job_folder

# Jump (in the parameter's unit) that makes a single reading a spike.
SPIKE_THRESHOLDS = {
    "Temperature": 5.0,
    "wl": 0.05,
    "temp": 2.0,
    "ec": 100.0,
    "VWC": 0.1,
    "EC": 0.1,
    "Temp": 5.0,
    "water_temp": 5.0,
    "logger_temp": 5.0,
    "water_height": 50.0,
}
# Months whose precipitation unheated gauges cannot measure (snow).
WINTER_MONTHS = (12, 1, 2, 3)
# Default grid step and maximum gap when the catalogue names no interval.
DEFAULT_GRID_STEP_S = 600
DEFAULT_MAX_GAP_S = 3600


def _series_interval(catalog: DataFrame) -> DataFrame:
    return catalog.select(*KEY, "interval_s").dropDuplicates(KEY)


def series_profile(archive: DataFrame, log: DataFrame) -> DataFrame:
    """Rows, nulls, time span and value range per series, for archive and log."""

    def prof(df: DataFrame, scope: str) -> DataFrame:
        return df.groupBy(*KEY).agg(
            F.lit(scope).alias("scope"),
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).cast("bigint").alias("null_values"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )

    return prof(archive, "archive").unionByName(prof(log.where(F.col("ts").isNotNull()), "log"))


def series_envelope(archive: DataFrame, unit: str = "day") -> DataFrame:
    """Minimum, maximum and count of non-null values per series and day."""
    return archive.groupBy(*KEY, F.to_date(F.date_trunc(unit, "ts")).alias("day")).agg(
        F.count("value").alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    )


def completeness_by_month(archive: DataFrame, catalog: DataFrame) -> DataFrame:
    """Share of expected readings present per series and month.

    A series is expected at its first time and every ``interval_s`` seconds after
    it, up to its last. Only months with an expected time have a row, and only
    series with a positive interval. Readings at other times count as present, but
    the share never exceeds 1.
    """
    iv = _series_interval(catalog).where("interval_s > 0")
    span = archive.groupBy(*KEY).agg(F.unix_micros(F.min("ts")).alias("_first"), F.unix_micros(F.max("ts")).alias("_last")).join(iv, KEY)
    first_month, last_month = (F.trunc(F.to_date(F.timestamp_micros(c)), "month") for c in ("_first", "_last"))
    months = span.withColumn("_step", F.col("interval_s") * 1_000_000).withColumn(
        "month", F.explode(F.sequence(first_month, last_month, F.expr("INTERVAL 1 MONTH")))
    )

    def times_before(edge: Column) -> Column:
        """How many expected times lie before an edge, as if the series went on for ever."""
        return F.greatest(F.expr("0L"), F.call_function("div", F.unix_micros(F.to_timestamp(edge)) - F.col("_first") + F.col("_step") - 1, F.col("_step")))

    in_all = F.call_function("div", F.col("_last") - F.col("_first"), F.col("_step")) + 1
    expected = F.least(times_before(F.add_months("month", 1)), in_all) - times_before(F.col("month"))
    present = (
        archive.where(F.col("value").isNotNull())
        .groupBy(*KEY, F.trunc(F.to_date("ts"), "month").alias("month"))
        .agg(F.count_distinct("ts").alias("present"))
    )
    out = months.select(*KEY, "month", expected.alias("expected")).where("expected > 0").join(present, [*KEY, "month"], "left")
    present_c = F.coalesce(F.col("present"), F.lit(0)).cast("bigint")
    return out.select(*KEY, "month", "expected", present_c.alias("present"), F.least(present_c / F.col("expected"), F.lit(1.0)).alias("completeness"))


def find_gaps(archive: DataFrame, catalog: DataFrame) -> DataFrame:
    """Consecutive non-null readings further apart than twice the nominal step."""
    rows = archive.where(F.col("value").isNotNull()).select(*KEY, "ts")
    nxt = with_previous(rows, KEY, [])
    iv = _series_interval(catalog)
    max_step = F.coalesce(F.col("interval_s") * 2, F.lit(DEFAULT_MAX_GAP_S))
    seconds = F.unix_seconds("next_ts") - F.unix_seconds("ts")
    out = nxt.join(iv, KEY, "left").where(F.col("next_ts").isNotNull() & (seconds > max_step))
    return out.select(*KEY, F.col("ts").alias("gap_start"), F.col("next_ts").alias("gap_end"), seconds.alias("seconds"))


def find_extremes(observations: DataFrame, bounds: DataFrame) -> DataFrame:
    """Readings outside the plausible range of their source and parameter.

    ``bounds`` has one row per source and parameter (a fixed, tiny table), so
    it is broadcast and the log is filtered map-side.
    """
    b = bounds.dropDuplicates(["source", "parameter"])
    j = observations.where(F.col("value").isNotNull()).join(b, ["source", "parameter"])
    side = F.when(F.col("value") < F.col("lo"), F.lit("low")).when(F.col("value") > F.col("hi"), F.lit("high"))
    return j.withColumn("side", side).where(F.col("side").isNotNull()).select(
        *KEY, "ts", "value", *ORDER, "side"
    )


def null_out_of_bounds(df: DataFrame, bounds: DataFrame) -> DataFrame:
    """Null values outside [lo, hi] of their source and parameter; keep the rows."""
    b = bounds.dropDuplicates(["source", "parameter"]).select("source", "parameter", "lo", "hi")
    j = df.join(b, ["source", "parameter"], "left")
    bad = F.col("lo").isNotNull() & ((F.col("value") < F.col("lo")) | (F.col("value") > F.col("hi")))
    return j.withColumn("value", F.when(bad, F.lit(None).cast("double")).otherwise(F.col("value"))).select(*df.columns)


def discard_season(archive: DataFrame, months: Sequence[int] = WINTER_MONTHS) -> DataFrame:
    """Remove rain gauge precipitation in the given months; keep all else."""
    winter = (
        (F.col("source") == "rain_gauge") & (F.col("parameter") == "Precipitation") & F.month("ts").isin(list(months))
    )
    return archive.where(~winter)


def regular_grid(archive: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every series on an even time grid, null where no reading sits exactly on a slot.

    The grid is generated in two steps: one row per series and chunk of about
    a day of slots, then the slots of each chunk. A long series therefore
    expands in many tasks, and the slots meet the readings through a join on
    (series, ts) that spreads evenly over the cluster.
    """
    iv = _series_interval(catalog)
    span = archive.groupBy(*KEY).agg(F.min("ts").alias("_first"), F.max("ts").alias("_last"))
    span = span.join(iv, KEY, "left").withColumn(
        "_step", (F.coalesce(F.col("interval_s"), F.lit(DEFAULT_GRID_STEP_S)) * 1_000_000).cast("bigint")
    )
    g0 = F.floor(F.unix_micros("_first") / F.col("_step")) * F.col("_step")
    g1 = F.floor(F.unix_micros("_last") / F.col("_step")) * F.col("_step")
    chunk = F.ceil(F.lit(86_400_000_000) / F.col("_step")) * F.col("_step")
    chunks = span.select(
        *KEY, "_step", g1.cast("bigint").alias("_g1"), chunk.cast("bigint").alias("_chunk"),
        F.explode(F.sequence(g0.cast("bigint"), g1.cast("bigint"), chunk.cast("bigint"))).alias("_c"),
    ).repartition(*KEY, "_c")
    slots = chunks.select(
        *KEY,
        F.explode(
            F.sequence(F.col("_c"), F.least(F.col("_c") + F.col("_chunk") - F.col("_step"), F.col("_g1")), F.col("_step"))
        ).alias("_us"),
    ).select(*KEY, F.timestamp_micros("_us").alias("ts"))
    rows = archive.select(*KEY, "ts", "value", clean_warning("warning").alias("warning"))
    return slots.join(rows, [*KEY, "ts"], "left")


def _notes_by_station(notes: DataFrame, action: str) -> DataFrame:
    """Usable ranges of one action, gathered per station (reversed ranges dropped)."""
    n = notes.where(
        (F.col("action") == action)
        & F.col("start_ts").isNotNull()
        & (F.col("end_ts").isNull() | (F.col("end_ts") >= F.col("start_ts")))
    )
    return n.groupBy("station").agg(
        F.collect_list(F.struct("parameter", "start_ts", "end_ts", "label")).alias("_ranges")
    )


def _applies(r: Column) -> Column:
    return (
        (r["parameter"].isNull() | (r["parameter"] == F.col("parameter")))
        & (r["start_ts"] <= F.col("ts"))
        & (r["end_ts"].isNull() | (F.col("ts") < r["end_ts"]))
    )


def mask_ranges(df: DataFrame, notes: DataFrame) -> DataFrame:
    """Null values inside ``mask`` ranges; add ``masked``. Rows are kept once each."""
    j = df.join(_notes_by_station(notes, "mask"), "station", "left")
    hit = F.coalesce(F.exists("_ranges", _applies), F.lit(False))
    return j.select(
        *[c for c in df.columns if c != "value"],
        F.when(hit, F.lit(None).cast("double")).otherwise(F.col("value")).alias("value"),
        hit.alias("masked"),
    ).select(*df.columns, "masked")


def flag_ranges(df: DataFrame, notes: DataFrame) -> DataFrame:
    """Add the labels of applying ``flag`` ranges to each row's warning."""
    j = df.join(_notes_by_station(notes, "flag"), "station", "left")
    labels = F.transform(F.filter(F.coalesce("_ranges", F.array()), _applies), lambda r: normalize_label(r["label"]))
    all_labels = F.concat(F.array(normalize_label(clean_warning("warning"))), labels)
    return j.withColumn("warning", join_labels(all_labels)).select(*df.columns)


def value_frequencies(observations: DataFrame) -> DataFrame:
    """Count of each distinct non-null value per series, ranked most frequent first."""
    counts = observations.where(F.col("value").isNotNull()).groupBy(*KEY, "value").agg(F.count(F.lit(1)).alias("count"))
    ranked = running_total(counts, KEY, [F.col("count").desc(), F.col("value").asc()], F.lit(1), "rank")
    return ranked.withColumn("rank", F.col("rank").cast("int"))


def warning_summary(observations: DataFrame, archive: DataFrame, notes: DataFrame) -> DataFrame:
    """Rows and stations per normalised warning label and origin."""

    def labels(df: DataFrame, col: str, origin: str) -> DataFrame:
        lab = normalize_label(col, collapse_spaces=True)
        return df.select(lab.alias("label"), F.lit(origin).alias("origin"), "station")

    u = (
        labels(observations, "warning", "observations")
        .unionByName(labels(archive, "warning", "archive"))
        .unionByName(labels(notes, "label", "field_notes"))
    )
    u = u.where(F.col("label").isNotNull() & (F.col("label") != "") & (F.col("label") != "nan"))
    return u.groupBy("label", "origin").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("station").cast("bigint").alias("stations")
    )


def attach_batch_warnings(observations: DataFrame, notes: DataFrame) -> DataFrame:
    """Add the labels of ``warn`` notes of the same station, trip and parameter."""
    warn = notes.where((F.col("action") == "warn") & F.col("batch_seq").isNotNull())
    per_trip = warn.groupBy("station", "batch_seq").agg(
        F.collect_list(F.struct("parameter", normalize_label("label").alias("label"))).alias("_w")
    )
    j = observations.join(per_trip, ["station", "batch_seq"], "left")
    fits = F.filter(
        F.coalesce("_w", F.array()), lambda r: r["parameter"].isNull() | (r["parameter"] == F.col("parameter"))
    )
    labels = F.concat(F.array(normalize_label("warning")), F.transform(fits, lambda r: r["label"]))
    return j.withColumn("warning", join_labels(labels)).select(*KEY, "ts", "value", "warning", *ORDER)


def late_batches(observations: DataFrame) -> DataFrame:
    """Batches delivering readings older than what earlier batches covered."""
    rows = observations.where(F.col("ts").isNotNull())
    per_batch = rows.groupBy(*KEY, "batch_seq").agg(F.min("ts").alias("min_ts"), F.max("ts").alias("max_ts"))
    w = Window.partitionBy(*KEY).orderBy("batch_seq").rowsBetween(Window.unboundedPreceding, -1)
    late = per_batch.withColumn("prior_max", F.max("max_ts").over(w)).where(F.col("min_ts") < F.col("prior_max"))
    counted = (
        rows.join(late.select(*KEY, "batch_seq", "prior_max"), [*KEY, "batch_seq"])
        .groupBy(*KEY, "batch_seq")
        .agg(F.count_if(F.col("ts") <= F.col("prior_max")).cast("bigint").alias("late_rows"))
    )
    return late.join(counted, [*KEY, "batch_seq"]).select(*KEY, "batch_seq", "min_ts", "max_ts", "prior_max", "late_rows")


def replayed_rows(observations: DataFrame) -> DataFrame:
    """Rows the log holds more than once (all nine columns equal, null equal to null).

    Nearly every row is there once, so rows are told apart by a 64-bit hash first,
    and only those that share theirs are compared whole. The shared hashes are
    written to the shared checkpoint folder: as their size is then known, few of
    them are sent to the log's rows, and the log is not shuffled to meet them.
    """
    columns = observations.columns
    hashed = observations.withColumn("_hash", F.xxhash64(*columns))
    sharing = F.count(F.lit(1)).over(Window.partitionBy("_hash"))
    folder = new_job_folder(observations.sparkSession, "replayed-rows")
    hashed.select("_hash", sharing.alias("_n")).where(F.col("_n") > 1).select("_hash").distinct().write.parquet(folder)
    shared = observations.sparkSession.read.parquet(folder)
    g = hashed.join(shared, "_hash", "left_semi").groupBy(*columns).agg(F.count(F.lit(1)).alias("copies"))
    return g.where(F.col("copies") > 1).select("file", "row_seq", "parameter", "batch_seq", "copies")


def stuck_sensor_runs(archive: DataFrame, min_length: int = 12) -> DataFrame:
    """Runs of at least ``min_length`` equal consecutive readings (not precipitation zeros)."""
    rows = archive.where(F.col("value").isNotNull()).select(*KEY, "ts", "value")
    measures = {"value": (F.first("value"), F.first("value")), "length": (F.count(F.lit(1)), F.sum("length"))}
    found = runs(rows, KEY, lambda before, row: before["value"] != row["value"], measures)
    zero_rain = (F.col("parameter") == "Precipitation") & (F.col("value") == 0)
    return found.where((F.col("length") >= min_length) & ~zero_rain)


def _threshold(thresholds: Mapping[str, float]) -> Column:
    expr = F.lit(None).cast("double")
    for p, t in thresholds.items():
        expr = F.when(F.col("parameter") == p, F.lit(float(t))).otherwise(expr)
    return expr


def spike_detection(archive: DataFrame, thresholds: Mapping[str, float] = SPIKE_THRESHOLDS) -> DataFrame:
    """Single readings that jump away from both neighbours in the same direction."""
    rows = archive.where(F.col("value").isNotNull() & F.col("parameter").isin(list(thresholds))).select(*KEY, "ts", "value")
    nb = with_previous(rows, KEY, ["value"]).withColumn("_t", _threshold(thresholds))
    v, p, n, t = F.col("value"), F.col("prev_value"), F.col("next_value"), F.col("_t")
    up = (v - p > t) & (v - n > t)
    down = (p - v > t) & (n - v > t)
    spikes = nb.where(F.col("prev_ts").isNotNull() & F.col("next_ts").isNotNull() & (up | down))
    return spikes.select(*KEY, "ts", "value", "prev_value", "next_value")


def _array_median(arr: Column) -> Column:
    s = F.array_sort(arr)
    n = F.size(s)
    mid = (n / 2).cast("int")
    return F.when(n % 2 == 1, F.get(s, mid)).otherwise((F.get(s, mid - 1) + F.get(s, mid)) / 2)


def despike_round(rows: DataFrame, k: int = 3, n_mad: float = 3.0) -> DataFrame:
    """Mark the outliers of one round among ``rows`` (series key, ts, value) as ``_out``."""
    nb = with_neighbours(rows, KEY, ["value"], k)
    window = F.concat(
        F.transform("_prev", lambda r: r["value"]), F.array(F.col("value")), F.transform("_next", lambda r: r["value"])
    )
    m = _array_median(window)
    scored = nb.withColumn("_m", m)
    mad = F.lit(1.4826) * _array_median(F.transform(window, lambda x: F.abs(x - F.col("_m"))))
    scored = scored.withColumn("_mad", mad)
    out = (F.col("_mad") > 0) & (F.abs(F.col("value") - F.col("_m")) > F.lit(n_mad) * F.col("_mad"))
    return scored.select(*KEY, "ts", "value", out.alias("_out"))


def iterative_despike(archive: DataFrame) -> DataFrame:
    """Rows removed by repeated rolling-median despiking, with the round that removed them.

    Series are independent, so after the first round only series that lost
    a reading in the previous round can change; each round re-examines just
    those series. Every round is a distributed job whose result is
    checkpointed to the shared checkpoint folder, so the lineage stays flat
    and a lost executor recomputes one round only. The loop ends when a
    round removes nothing.
    """
    ensure_rdd_checkpoint_dir(archive.sparkSession)
    active = archive.where(F.col("value").isNotNull()).select(*KEY, "ts", "value")
    removed: DataFrame | None = None
    rnd = 0
    while True:
        rnd += 1
        marked = despike_round(active).checkpoint()
        out = marked.where(F.col("_out")).select(*KEY, "ts", "value", F.lit(rnd).alias("round"))
        if out.isEmpty():
            break
        removed = out if removed is None else removed.unionByName(out)
        touched = out.select(*KEY).distinct()
        active = marked.where(~F.col("_out")).join(touched, KEY, "left_semi").select(*KEY, "ts", "value")
    if removed is None:
        spark = archive.sparkSession
        return spark.createDataFrame([], "source string, station string, parameter string, ts timestamp, value double, round int")
    return removed


def sampling_interval(observations: DataFrame) -> DataFrame:
    """Lower-median step between distinct reading times per series and export file.

    A file holds one logger download, so its times fit one aggregation
    buffer; the gaps are taken from the sorted array of its distinct times.
    """
    per_file = observations.groupBy(*KEY, "file").agg(F.array_sort(F.collect_set(F.unix_seconds("ts"))).alias("_t"))
    gaps = F.transform(F.slice("_t", 2, F.greatest(F.size("_t") - 1, F.lit(0))), lambda x, i: x - F.get(F.col("_t"), i))
    g = per_file.withColumn("_g", F.array_sort(gaps))
    med = F.get(F.col("_g"), ((F.size("_g") - 1) / 2).cast("int"))
    g = g.withColumn("median_step", F.when(F.size("_g") > 0, med).cast("bigint"))
    irregular = F.size(F.filter("_g", lambda x: x != F.col("median_step"))).cast("bigint")
    return g.select(*KEY, "file", "median_step", F.coalesce(irregular, F.lit(0)).cast("bigint").alias("irregular"))


def clock_errors(observations: DataFrame, span: tuple[str, str] = NETWORK_SPAN) -> DataFrame:
    """Rows dated outside the network span or earlier than the line before them in the file."""
    rows = observations.select("file", "row_seq", "parameter", "ts").distinct()
    w = Window.partitionBy("file", "parameter").orderBy("row_seq")
    prev_ts = F.lag("ts").over(w)
    lo = F.to_timestamp(F.lit(span[0]))
    hi = F.to_timestamp(F.date_add(F.to_date(F.lit(span[1])), 1))
    with_prev = rows.withColumn("_prev", prev_ts).where(F.col("ts").isNotNull())
    reason = F.when((F.col("ts") < lo) | (F.col("ts") >= hi), F.lit("outside_span")).when(
        F.col("ts") < F.col("_prev"), F.lit("backwards")
    )
    return with_prev.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "file", "row_seq", "parameter", "ts", "reason"
    )


def station_health(catalog: DataFrame, archive: DataFrame, observations: DataFrame, notes: DataFrame) -> DataFrame:
    """Last reading, silent days, open ranges and null share per catalogue station."""
    obs_t = observations.where(F.col("ts").isNotNull())
    ref = obs_t.select(F.max("ts")).scalar()

    def good(df: DataFrame) -> DataFrame:
        return df.where(F.col("ts").isNotNull() & F.col("value").isNotNull()).select("station", "ts")

    last = good(archive).unionByName(good(observations)).groupBy("station").agg(F.max("ts").alias("last_ts"))
    nulls = obs_t.groupBy("station").agg(
        (F.count_if(F.col("value").isNull()) / F.count(F.lit(1))).alias("null_share")
    )
    open_n = (
        notes.where(F.col("action").isin("mask", "flag") & F.col("end_ts").isNull())
        .groupBy("station")
        .agg(F.count(F.lit(1)).alias("open_notes"))
    )
    st = catalog.select("station").distinct()
    out = st.join(last, "station", "left").join(nulls, "station", "left").join(open_n, "station", "left")
    silent = F.floor((F.unix_seconds(ref) - F.unix_seconds("last_ts")) / 86400).cast("bigint")
    return out.select(
        "station", "last_ts", silent.alias("silent_days"), "null_share",
        F.coalesce(F.col("open_notes"), F.lit(0)).cast("bigint").alias("open_notes"),
    )


def series_quantiles_approx(archive: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles per series and month (mergeable sketch)."""
    rows = archive.where(F.col("value").isNotNull())
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    agg = rows.groupBy(*KEY, F.trunc(F.to_date("ts"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select(*KEY, "month", "n", F.col("_q")[0].alias("q05"), F.col("_q")[1].alias("q50"), F.col("_q")[2].alias("q95"))


def distinct_times_approx(observations: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Exact row count and a Theta-sketch estimate of distinct times per series and batch.

    The sketch is exact while a group has fewer distinct times than its
    nominal entries (2^14) and has a relative standard error of about
    0.8 % beyond, so estimates stay well within 5 %. Sketches merge
    map-side, so a group holding a large share of the log is no hot task.
    """
    sketch = F.theta_sketch_agg(F.unix_micros("ts"), lg_nom_entries)
    agg = observations.groupBy(*KEY, "batch_seq").agg(F.count(F.lit(1)).alias("rows"), sketch.alias("_s"))
    return agg.select(
        *KEY, "batch_seq", "rows", F.round(F.theta_sketch_estimate("_s")).cast("bigint").alias("distinct_ts")
    )


def wide_export(archive: DataFrame, parameters: Mapping[str, Sequence[str]] = SOURCE_PARAMETERS) -> DataFrame:
    """One row per station and time with the source's parameters as p1, p2, p3."""
    pos = F.lit(None).cast("int")
    for src, params in parameters.items():
        for i, p in enumerate(params, start=1):
            pos = F.when((F.col("source") == src) & (F.col("parameter") == p), F.lit(i)).otherwise(pos)
    rows = archive.withColumn("_pos", pos)
    aggs = [F.max(F.when(F.col("_pos") == i, F.col("value"))).alias(f"p{i}") for i in (1, 2, 3)]
    return rows.groupBy("source", "station", "ts").agg(*aggs)
