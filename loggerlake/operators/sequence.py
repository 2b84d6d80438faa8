"""Ordered-series building blocks that stay parallel on long series.

A window partitioned by the series key alone sends a whole series to one
task; the spring transducer alone holds a tenth of all readings, so such a
window would make one task hold a tenth of the data. The helpers here split
each series into time buckets (a day by default), work inside each bucket
with ordinary windows, and stitch bucket borders through a small per-bucket
summary: one row per series and bucket, whose own window runs over at most a
few thousand rows per series. A task therefore holds one series-day, however
long the archive grows.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loggerlake.session import ensure_rdd_checkpoint_dir

_B = "_bucket"


def _last_k(arr: Column, k: int) -> Column:
    return F.slice(arr, F.greatest(F.size(arr) - F.lit(k - 1), F.lit(1)), k)


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    payload: Sequence[str],
    k: int = 1,
    ts: str = "ts",
    unit: str = "day",
) -> DataFrame:
    """Add ``_prev`` and ``_next``: arrays of the k rows before and after.

    Rows are ordered by ``ts`` within each ``keys`` group (``ts`` must be
    non-null and unique per group). Each array element is a struct of
    ``ts`` and the ``payload`` columns, oldest first; arrays are shorter
    near the ends of a series.
    """
    row = F.struct(F.col(ts).alias("ts"), *[F.col(c) for c in payload])
    part = [*keys, _B]
    w = Window.partitionBy(*part).orderBy(ts)
    base = (
        df.withColumn(_B, F.date_trunc(unit, ts))
        .withColumn("_row", row)
        .withColumn("_prev_in", F.collect_list("_row").over(w.rowsBetween(-k, -1)))
        .withColumn("_next_in", F.collect_list("_row").over(w.rowsBetween(1, k)))
        .withColumn("_rn", F.row_number().over(w))
        .withColumn("_cnt", F.count(F.lit(1)).over(Window.partitionBy(*part)))
    )
    edges = (
        base.where((F.col("_rn") <= k) | (F.col("_rn") > F.col("_cnt") - k))
        .groupBy(*part)
        .agg(
            F.array_sort(F.collect_list(F.when(F.col("_rn") <= k, F.col("_row")))).alias("_head"),
            F.array_sort(F.collect_list(F.when(F.col("_rn") > F.col("_cnt") - k, F.col("_row")))).alias("_tail"),
        )
    )
    wb = Window.partitionBy(*keys).orderBy(_B)
    halo = edges.select(
        *part,
        _last_k(F.flatten(F.collect_list("_tail").over(wb.rowsBetween(-k, -1))), k).alias("_halo_prev"),
        F.slice(F.flatten(F.collect_list("_head").over(wb.rowsBetween(1, k))), 1, k).alias("_halo_next"),
    )
    out = base.join(halo, part, "left")
    return out.select(
        *[c for c in df.columns],
        _last_k(F.concat(F.coalesce("_halo_prev", F.array()), "_prev_in"), k).alias("_prev"),
        F.slice(F.concat("_next_in", F.coalesce("_halo_next", F.array())), 1, k).alias("_next"),
    )


def with_previous(
    df: DataFrame, keys: Sequence[str], payload: Sequence[str], ts: str = "ts", unit: str = "day"
) -> DataFrame:
    """Add ``prev_ts`` and ``prev_<col>`` for each payload column (null at series start)."""
    out = with_neighbours(df, keys, payload, 1, ts, unit)
    p = F.get(F.col("_prev"), 0)
    n = F.get(F.col("_next"), 0)
    cols = [p["ts"].alias("prev_ts"), n["ts"].alias("next_ts")]
    cols += [p[c].alias(f"prev_{c}") for c in payload] + [n[c].alias(f"next_{c}") for c in payload]
    return out.select(*df.columns, *cols)


def runs(
    df: DataFrame,
    keys: Sequence[str],
    breaks: Callable[[Column, Column], Column],
    measures: Mapping[str, tuple[Column, Column]],
    ts: str = "ts",
) -> DataFrame:
    """Runs of consecutive rows: ``keys``, ``start_ts``, ``end_ts`` and ``measures``.

    ``breaks(before, row)`` tells whether a row starts a new run after the row
    before it; both are structs of the columns. A measure is given as the
    aggregate over a run's rows and the one that combines such aggregates of a
    run's parts. ``ts`` must be non-null and unique per group.

    Rows are shuffled once, to their series-day, and leave it as runs. Only a
    day's first and last run can go on in another day, so only these meet per series.
    """
    row = F.struct(ts, *[c for c in df.columns if c not in (*keys, ts)])
    day = [*keys, "_day"]
    in_day = Window.partitionBy(*day).orderBy(ts)
    parts = (
        df.withColumns({"_day": F.to_date(ts), "_row": row})
        .withColumn("_before", F.lag("_row").over(in_day))
        .withColumn("_part", F.count_if(F.col("_before").isNull() | breaks(F.col("_before"), F.col("_row"))).over(in_day))
        .groupBy(*day, "_part")
        .agg(F.min("_row").alias("_first"), F.max("_row").alias("_last"), *[rows.alias(m) for m, (rows, _) in measures.items()])
        .withColumn("_inner", (F.col("_part") > 1) & (F.col("_part") < F.max("_part").over(Window.partitionBy(*day))))
        .withColumn("_alone", F.when(F.col("_inner"), F.col(f"_first.{ts}")))
    )
    across = Window.partitionBy(*keys, "_alone").orderBy(f"_first.{ts}")
    goes_on = (F.lag("_day").over(across) < F.col("_day")) & ~breaks(F.lag("_last").over(across), F.col("_first"))
    return (
        parts.withColumn("_goes_on", F.coalesce(goes_on, F.lit(False)))
        .withColumn("_run", F.count_if(~F.col("_goes_on")).over(across))
        .groupBy(*keys, "_alone", "_run")
        .agg(F.min(f"_first.{ts}").alias("start_ts"), F.max(f"_last.{ts}").alias("end_ts"), *[whole.alias(m) for m, (_, whole) in measures.items()])
        .drop("_alone", "_run")
    )


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column], weight: Column, name: str) -> DataFrame:
    """Add ``name``: the sum of ``weight`` over the rows of a group up to and including each row.

    ``order`` must tell the rows of a group apart. Rows are sorted over all
    tasks by range, so a group may span many tasks; each task adds up its own
    rows, and one subtotal per task and group carries the sum over.
    """
    ensure_rdd_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*keys, *order).withColumn("_task", F.spark_partition_id()).checkpoint()
    task = [*keys, "_task"]
    carried = Window.partitionBy(*keys).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    subtotals = ranged.groupBy(*task).agg(F.sum(weight).alias("_subtotal"))
    before = subtotals.select(*task, F.coalesce(F.sum("_subtotal").over(carried), F.lit(0)).alias("_before"))
    own = F.sum(weight).over(Window.partitionBy(*task).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    return ranged.withColumn("_own", own).join(before, task).select(*df.columns, (F.col("_own") + F.col("_before")).alias(name))
