"""The monthly job: one field trip's exports added to the archive that already exists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlake.functions.names import folder_batch_seq
from loggerlake.operators.merge import drop_null_winners
from loggerlake.plans import ingest_jobs as I
from loggerlake.plans.archive_jobs import upsert_rows_to
from loggerlake.schema import KEY
from loggerlake.session import new_job_folder
from loggerlake.sources import archive_store as S


def series_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Per series how many times were ``inserted``, ``updated`` or ``deleted``, and the first and last of them.

    A time is updated if its value or warning differs; series without a change
    have no row. Both versions are read into one aggregation, so neither is sorted
    for a join. They meet by their time before they are sorted, so that no task
    sorts all it has read.
    """
    def version(name: str):
        return F.max(F.when(F.col("version") == name, F.struct("value", "warning"))).alias(name)

    both = before.select(*KEY, "ts", "value", "warning", F.lit("before").alias("version")).unionByName(
        after.select(*KEY, "ts", "value", "warning", F.lit("after").alias("version"))
    )
    times = both.repartition(*KEY, "ts").groupBy(*KEY, "ts").agg(version("before"), version("after"))
    times = times.where(~F.col("before").eqNullSafe(F.col("after")))
    inserted, deleted = F.col("before").isNull(), F.col("after").isNull()
    return times.groupBy(*KEY).agg(
        F.count_if(inserted).alias("inserted"),
        F.count_if(~inserted & ~deleted).alias("updated"),
        F.count_if(deleted).alias("deleted"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def update_archive(inputs: I.Inputs, archive_path: str, report_path: str) -> DataFrame:
    """Merge the exports of ``inputs`` into the stored archive and return :func:`series_changes`.

    Only the (source, month) partitions that the exports touch are read and
    rewritten. ``report_path`` is a new folder for the report on every expected
    export, missing and rejected ones included.
    """
    spark = inputs.spark
    I.file_report(inputs).write.parquet(report_path)
    rows = I.all_source_rows(inputs).checkpoint()
    touched = rows.select("source", F.date_format("ts", "yyyy-MM").alias("month")).distinct().checkpoint()

    def stored() -> DataFrame:
        return drop_null_winners(S.rows_in_partitions(spark.read.parquet(archive_path), touched))

    before = stored().checkpoint()  # its files are about to be replaced
    upsert_rows_to(spark, rows, archive_path)
    return series_changes(before, stored())


def monthly_update_in(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Store the archive of all trips but the latest as ``archive`` in the new ``folder``, then update it with the latest."""
    trip = folder_batch_seq("folder")
    latest = I.Inputs(spark, root).table("export_files").select(F.max(trip)).first()[0]
    is_latest = F.coalesce(trip == latest, F.lit(False))
    earlier = I.Inputs(spark, root, listed=~is_latest)
    S.write_archive(I.merge_with_archive(earlier, I.all_source_rows(earlier), keep_null_winners=True), f"{folder}/archive", touched_only=False)
    return update_archive(I.Inputs(spark, root, listed=is_latest), f"{folder}/archive", f"{folder}/report")


def monthly_update(spark: SparkSession, root: str) -> DataFrame:
    """What the latest field trip's exports change in the archive of all earlier trips."""
    return monthly_update_in(spark, root, new_job_folder(spark, "monthly-update"))
