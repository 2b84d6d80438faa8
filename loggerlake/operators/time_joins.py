"""Joins of rows by the latest earlier time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tolerance_s: int,
    order: Sequence[str] = (),
    name: str = "match",
    ts: str = "ts",
) -> DataFrame:
    """Add the latest row of ``right`` at or before each row of ``left`` as the struct ``name``.

    A match has the same ``keys``, is at most ``tolerance_s`` seconds older, and
    is null if there is none. At equal times the row with the largest ``order``
    columns counts. Rows of ``right`` without a time never match; rows of
    ``left`` without one stay, without a match.

    Rows are merged by time within buckets of a day, or of the tolerance if that
    is longer. Each bucket also gets the last row of the bucket before it, which
    is the only one there that can match, so a task holds one bucket of a series
    and every row is shuffled once.
    """
    length = max(tolerance_s, 86_400)

    def bucket(time: Column) -> Column:
        return F.floor(F.unix_micros(time) / F.lit(length * 1_000_000)).cast("bigint")

    rest = [c for c in right.columns if c not in (*keys, ts, *order)]
    row = F.struct(ts, *order, *rest)
    others = right.where(F.col(ts).isNotNull()).select(*keys, bucket(F.col(ts)).alias("_bucket"), F.col(ts).alias("_ts"), row.alias("_row"))
    latest = F.max_by("_row", F.struct("_ts", *[F.col(f"_row.{c}") for c in order]))
    carried = others.groupBy(*keys, "_bucket").agg(latest.alias("_row")).select(
        *keys, (F.col("_bucket") + 1).alias("_bucket"), F.col(f"_row.{ts}").alias("_ts"), "_row"
    )
    own = left.select(*keys, bucket(F.col(ts)).alias("_bucket"), F.col(ts).alias("_ts"), F.struct(*left.columns).alias("_left"))
    merged = own.unionByName(others.unionByName(carried), allowMissingColumns=True)
    # at equal times rows of the right side come first, in their order
    by_time = Window.partitionBy(*keys, "_bucket").orderBy(
        "_ts", F.col("_left").isNotNull(), *[F.col(f"_row.{c}") for c in order]
    )
    before = F.last("_row", ignorenulls=True).over(by_time.rowsBetween(Window.unboundedPreceding, 0))
    found = merged.withColumn("_before", before).where("_left IS NOT NULL")
    near = F.unix_micros("_ts") - F.unix_micros(f"_before.{ts}") <= tolerance_s * 1_000_000
    return found.select("_left.*", F.when(near, F.col("_before")).alias(name))
