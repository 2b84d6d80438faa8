"""Merging overlapping downloads into one archive row per (series, ts).

All rows of a series time, archive and every field trip alike, meet in one
grouped aggregation on (source, station, parameter, ts). The winner is the
largest (last) or smallest (first) row in arrival order, taken with
``max``/``min`` over a struct that leads with the arrival columns. Rows are
shuffled before they are sorted for this: overlapping copies come from different
files, so a task that reads a file finds few of them, and would sort all it reads
in vain. A time key is spread evenly over the hash partitions, so a series that
holds a large share of all rows does not make a hot task.

Resolving many batches in one pass equals merging them one by one in trip
order: under each rule the winner is simply the first or last eligible row.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loggerlake.schema import KEY, ORDER, POLICIES, MergePolicy

_ROW = ORDER + ["value", "warning"]


def _flag(policies: Mapping[str, MergePolicy], hits: list[str], default: bool) -> Column:
    """True for rows whose source is in ``hits``; ``default`` for unknown sources."""
    expr = F.col("source").isin(hits) if hits else F.lit(False)
    return F.when(F.col("source").isin(list(policies)), expr).otherwise(F.lit(default))


def keep_last_flag(policies: Mapping[str, MergePolicy] = POLICIES) -> Column:
    return _flag(policies, [s for s, p in policies.items() if p.keep == "last"], True)


def drop_before_flag(policies: Mapping[str, MergePolicy] = POLICIES) -> Column:
    return _flag(policies, [s for s, p in policies.items() if p.drop_before], False)


def drop_after_flag(policies: Mapping[str, MergePolicy] = POLICIES) -> Column:
    return _flag(policies, [s for s, p in policies.items() if p.drop_after], False)


def _eligible(arrivals: DataFrame, policies: Mapping[str, MergePolicy]) -> DataFrame:
    """Remove null-valued batch rows for sources that ignore them."""
    is_batch = F.col("batch_seq") > 0
    return arrivals.where(~(drop_before_flag(policies) & is_batch & F.col("value").isNull()))


def resolve_duplicates(
    arrivals: DataFrame,
    policies: Mapping[str, MergePolicy] = POLICIES,
    keep_null_winners: bool = False,
    with_prior: bool = False,
    piece: str | None = None,
) -> DataFrame:
    """One winning row per (series, ts) under each source's rule.

    ``arrivals`` has the series key, ``ts``, ``value``, ``warning`` and the
    arrival columns; archive rows carry batch 0. The winner keeps its own
    value, warning and arrival columns. With ``keep_null_winners`` the null
    winners that a rule would delete are kept (the stored form, so that a
    replayed old batch cannot revive a deleted reading). With ``with_prior``
    the archive's own row for the same time is returned as ``prior_value``,
    ``prior_warning`` and ``prior_present``, from the same aggregation. With
    ``piece`` (such as ``hour``) the result has the start of that piece of time
    in a column of this name, and all its rows of a series lie together, so
    that grouping by both needs no further shuffle.
    """
    rows = _eligible(arrivals, policies).withColumn("_last", keep_last_flag(policies))
    entry = F.struct(*[F.col(c) for c in _ROW])
    aggs = [
        F.max(F.when(F.col("_last"), entry)).alias("_w_last"),
        F.min(F.when(~F.col("_last"), entry)).alias("_w_first"),
    ]
    if with_prior:
        prior = F.struct(F.col("value"), F.col("warning"))
        aggs.append(F.max(F.when(F.col("batch_seq") == 0, prior)).alias("_prior"))
    # Rows meet by their time before they are sorted, so that no task sorts all it has read.
    pieces = [piece] if piece else []
    if piece:
        rows = rows.withColumn(piece, F.date_trunc(piece, "ts"))
    grouped = rows.repartition(*KEY, piece or "ts").groupBy(*KEY, *pieces, "ts").agg(*aggs)
    win = F.coalesce(F.col("_w_last"), F.col("_w_first"))
    cols = [F.col(c) for c in KEY] + [F.col("ts")] + [win[c].alias(c) for c in ["value", "warning"] + ORDER]
    cols += [F.col(c) for c in pieces]
    if with_prior:
        cols += [
            F.col("_prior.value").alias("prior_value"),
            F.col("_prior.warning").alias("prior_warning"),
            F.col("_prior").isNotNull().alias("prior_present"),
        ]
    out = grouped.select(*cols)
    if not keep_null_winners:
        out = drop_null_winners(out, policies)
    return out


def drop_null_winners(df: DataFrame, policies: Mapping[str, MergePolicy] = POLICIES) -> DataFrame:
    """Hide readings whose winner is null for sources that delete them."""
    return df.where(~(drop_after_flag(policies) & F.col("value").isNull()))


def merge(
    archive_rows: DataFrame,
    batch_rows: DataFrame,
    policies: Mapping[str, MergePolicy] = POLICIES,
    keep_null_winners: bool = False,
) -> DataFrame:
    """Append batch rows to archive rows (both arrival-shaped) and resolve."""
    return resolve_duplicates(archive_rows.unionByName(batch_rows), policies, keep_null_winners)


def count_duplicates(batch_rows: DataFrame, archive_rows: DataFrame) -> DataFrame:
    """Surplus rows per series and batch when that batch meets the archive.

    A time seen n times among the batch's rows plus the archive's row adds
    n - 1. Per batch time this is (batch rows - 1) plus one when the archive
    already has that time, so the batch is pre-aggregated to distinct times
    before it meets the archive in a single join. Rows without a time are
    not counted.
    """
    per_ts = batch_rows.where(F.col("ts").isNotNull()).groupBy(*KEY, "batch_seq", "ts").agg(F.count(F.lit(1)).alias("n"))
    arch = archive_rows.select(*KEY, "ts").distinct().withColumn("_in_archive", F.lit(1))
    joined = per_ts.join(arch, KEY + ["ts"], "left")
    surplus = F.col("n") - 1 + F.coalesce(F.col("_in_archive"), F.lit(0))
    counted = joined.groupBy(*KEY, "batch_seq").agg(F.sum(surplus).cast("bigint").alias("duplicates"))
    # Series-batches whose rows all lack a time still get a row, with 0.
    groups = batch_rows.select(*KEY, "batch_seq").distinct()
    out = groups.join(counted, [*KEY, "batch_seq"], "left")
    return out.select(*KEY, "batch_seq", F.coalesce("duplicates", F.lit(0)).cast("bigint").alias("duplicates"))


def conflicting_duplicates(pooled: DataFrame) -> DataFrame:
    """Series times whose pooled rows hold two or more distinct non-null values.

    Rows are shuffled and sorted once, by series, time and trip. Most times have a
    single value, so the least and the largest value of each time are compared
    first, and sets are built only where they differ.
    """
    at_time = Window.partitionBy(*KEY, "ts").orderBy("batch_seq")
    every = at_time.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = pooled.select(
        *KEY, "ts", "value", "batch_seq",
        F.min("value").over(every).alias("min_value"),
        F.max("value").over(every).alias("max_value"),
        F.row_number().over(at_time).alias("_row"),
    )
    # NaN is larger than any other value, and each one counts as a value of its own.
    differing = rows.where((F.col("min_value") < F.col("max_value")) | F.isnan("max_value"))
    counted = differing.select(
        *KEY, "ts",
        F.count(F.lit(1)).over(every).alias("n_rows"),
        F.size(F.collect_set("value").over(every)).cast("bigint").alias("n_values"),
        "min_value", "max_value",
        F.array_sort(F.collect_set(F.col("batch_seq").cast("bigint")).over(every)).alias("batches"),
        "_row",
    )
    return counted.where((F.col("_row") == 1) & (F.col("n_values") >= 2)).drop("_row")


def latest_reading(arrivals: DataFrame) -> DataFrame:
    """Per series, the non-null reading with the largest time, then arrival."""
    rows = arrivals.where(F.col("ts").isNotNull() & F.col("value").isNotNull())
    best = F.max(F.struct("ts", *ORDER, "value")).alias("_best")
    return rows.groupBy(*KEY).agg(best).select(*KEY, F.col("_best.ts").alias("ts"), F.col("_best.value").alias("value"))


def archive_changes(arrivals: DataFrame, policies: Mapping[str, MergePolicy] = POLICIES) -> DataFrame:
    """Inserts, updates and deletes a merge makes to the archive.

    The archive side counts rows the rule would hide (null values of sources
    that delete null winners) as absent, and ``null`` equals ``null``.
    """
    res = resolve_duplicates(arrivals, policies, keep_null_winners=True, with_prior=True)
    hides = drop_after_flag(policies)
    before = F.col("prior_present") & ~(hides & F.col("prior_value").isNull())
    after = ~(hides & F.col("value").isNull())
    same = F.col("prior_value").eqNullSafe(F.col("value")) & F.col("prior_warning").eqNullSafe(F.col("warning"))
    change = (
        F.when(before & ~after, F.lit("delete"))
        .when(~before & after, F.lit("insert"))
        .when(before & after & ~same, F.lit("update"))
    )
    out = res.select(
        *KEY,
        "ts",
        change.alias("change"),
        F.when(before, F.col("prior_value")).alias("old_value"),
        F.when(after, F.col("value")).alias("new_value"),
        F.when(before, F.col("prior_warning")).alias("old_warning"),
        F.when(after, F.col("warning")).alias("new_warning"),
    )
    return out.where(F.col("change").isNotNull())
