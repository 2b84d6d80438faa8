"""Loading the input tables of a monitoring archive.

Every table is one Parquet dataset ``<root>/<name>.parquet``. Readers select
only the columns a job needs, so Spark prunes the scan and pushes filters
into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlake.functions.labels import clean_warning
from loggerlake.schema import ARCHIVE_COLUMNS, KEY, ORDER


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table by name."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def observations(spark: SparkSession, root: str) -> DataFrame:
    """The ingest log: one row per parsed reading of one uploaded export."""
    return read_table(spark, root, "observations")


def archive(spark: SparkSession, root: str) -> DataFrame:
    """The merged archive with ``NaN`` warnings as null."""
    df = read_table(spark, root, "archive")
    return df.select(*KEY, "ts", "value", clean_warning("warning").alias("warning"))


def catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "series_catalog")


def archive_as_arrivals(archive_df: DataFrame) -> DataFrame:
    """Archive rows in the arrival-ordered shape, ahead of every trip.

    The archive precedes all field trips, so its rows get batch 0.
    Stored archives that keep their own arrival columns pass them through.
    """
    cols = set(archive_df.columns)
    out = archive_df.select(
        *KEY,
        "ts",
        "value",
        clean_warning("warning").alias("warning"),
        (F.col("batch_seq") if "batch_seq" in cols else F.lit(0)).cast("bigint").alias("batch_seq"),
        (F.col("file") if "file" in cols else F.lit("")).cast("string").alias("file"),
        (F.col("row_seq") if "row_seq" in cols else F.lit(0)).cast("bigint").alias("row_seq"),
    )
    return out


def observations_as_arrivals(obs: DataFrame) -> DataFrame:
    """Observations with a time, in the arrival-ordered shape."""
    return obs.where(F.col("ts").isNotNull()).select(
        *KEY, "ts", "value", clean_warning("warning").alias("warning"), *ORDER
    )


def visible_archive(df: DataFrame) -> DataFrame:
    """Only the archive columns."""
    return df.select(*ARCHIVE_COLUMNS)
