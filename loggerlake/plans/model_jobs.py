"""Learned checks: clogged rain gauges and the level loggers' response to rain.

Both jobs learn from the study network's hourly readings and from the archive
with all newer readings merged in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loggerlake.operators import clogging, rain_response
from loggerlake.operators import hydro as H
from loggerlake.operators.quality import null_out_of_bounds
from loggerlake.plans.archive_jobs import merge_observations
from loggerlake.session import ensure_rdd_checkpoint_dir
from loggerlake.sources import tables as T


def model_readings(spark: SparkSession, root: str) -> DataFrame:
    """Plausible rain and water heights of the archive's and the study's stations, with their ``network``.

    They are written once to the shared checkpoint folder. Stations that the
    catalogue doesn't name have no network.
    """
    ensure_rdd_checkpoint_dir(spark)
    used = "(source = 'rain_gauge' AND parameter = 'Precipitation') OR (source = 'level' AND parameter = 'water_height')"
    networks = T.catalog(spark, root).groupBy("source", "station").agg(F.min("network").alias("network"))
    bounded = null_out_of_bounds(merge_observations(spark, root).where(used), T.read_table(spark, root, "value_bounds"))
    columns = ["network", "source", "parameter", "station", "ts", "value"]
    archived = bounded.join(networks, ["source", "station"], "left").select(columns)
    study = T.read_table(spark, root, "study_hourly").where(used).select(columns)
    return archived.unionByName(study).where("value IS NOT NULL").checkpoint()


def clog_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Score every gauge-day for clogging with models trained on field-log labels.

    Gauge-days that the field logs mark clogged are positive examples, all others
    negative ones. No score comes from a model that has seen the gauge. Returns the
    features, the label (``clogged``) and the score per gauge-day.
    """
    days = clogging.gauge_day_features(H.rain(model_readings(spark, root))).checkpoint()
    notes = T.read_table(spark, root, "field_notes").select("station", "start_ts", "end_ts", "label", "batch_seq")
    study_notes = T.read_table(spark, root, "study_notes").select("station", "start_ts", "end_ts", "label")
    labels = clogging.clog_labels(notes.unionByName(study_notes, allowMissingColumns=True), T.observations(spark, root), days)
    data = days.join(labels, ["station", "day"], "left").withColumn("label", F.coalesce("label", F.lit(0.0))).checkpoint()
    scored = clogging.score_unseen_gauges(data)
    return scored.select(
        "station", "day", "network", "total", "network_total", *clogging.FEATURES, F.col("label").cast("int").alias("clogged"), "score"
    )


def level_response_model(spark: SparkSession, root: str) -> DataFrame:
    """Learn how each level logger's water follows its network's rain, and predict the peak of every interflow event."""
    readings = model_readings(spark, root)
    levels = readings.where("source = 'level'")
    networks = levels.groupBy("station").agg(F.min("network").alias("network"))
    events = H.interflow_events(readings).join(networks, "station")
    return rain_response.event_peaks(events, levels, H.rain(readings))
