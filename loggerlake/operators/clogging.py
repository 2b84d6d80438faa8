"""Recognising clogged rain gauges by their neighbours.

A clogged funnel loses rain and lets the rest drip through for hours, so a gauge
is compared with the median of its network hour by hour, over the days around each day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loggerlake.functions.labels import normalize_label

#: Field-log labels that mean a rain gauge funnel was blocked.
CLOG_LABELS = ("clogged",)
#: Days before and after a day that are looked at with it.
DAYS_AROUND = (1, 4)
FEATURES = tuple(f"{name}_{k}d" for k in DAYS_AROUND for name in ("catch", "missed", "drip", "burst", "network_rain"))


def gauge_day_features(rain: DataFrame) -> DataFrame:
    """One row per gauge and day with rain readings: ``network``, ``station``, ``day``, ``total``, ``network_total`` and ``FEATURES``.

    ``rain`` has ``network``, ``station``, ``ts`` and ``value``; rows with a null
    in any of them or a value that isn't a finite amount are left out. For each span of days, the features are

    - ``catch``: log of the gauge's rain over the network's,
    - ``missed``: share of the network's rain that fell in hours when the gauge had less,
    - ``drip``: share of the gauge's rain in hours when the network had none,
    - ``burst``: log of the gauge's wettest hour over the network's,
    - ``network_rain``: log of the network's rain, which tells how much the others say.
    """
    hours = (
        rain.dropna(subset=["network", "station", "ts"])
        .where("value >= 0 AND value < double('Infinity')")
        .groupBy("network", "station", F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.sum("value").alias("own"))
    )
    middle = hours.groupBy("network", "hour").agg(F.median("own").alias("others"))
    days = (
        hours.join(middle, ["network", "hour"])
        .groupBy("network", "station", F.to_date("hour").alias("day"))
        .agg(
            F.sum("own").alias("own"),
            F.sum("others").alias("others"),
            F.sum(F.greatest(F.col("others") - F.col("own"), F.lit(0.0))).alias("missed"),
            F.sum(F.when(F.col("others") == 0, F.col("own")).otherwise(0.0)).alias("drip"),
            F.max("own").alias("own_burst"),
            F.max("others").alias("others_burst"),
        )
    )
    found = []
    for k in DAYS_AROUND:
        # one row a day, so a gauge's window holds some 365 rows a year
        around = Window.partitionBy("network", "station").orderBy(F.unix_date("day")).rangeBetween(-k, k)
        own, others = F.sum("own").over(around) + 0.5, F.sum("others").over(around) + 0.5
        found += [
            F.log(own / others),
            F.sum("missed").over(around) / others,
            F.sum("drip").over(around) / own,
            F.log((F.max("own_burst").over(around) + 0.2) / (F.max("others_burst").over(around) + 0.2)),
            F.log(others),
        ]
    named = [f.alias(name) for name, f in zip(FEATURES, found)]
    return days.select("network", "station", "day", F.col("own").alias("total"), F.col("others").alias("network_total"), *named)


def clog_labels(notes: DataFrame, observations: DataFrame, gauge_days: DataFrame) -> DataFrame:
    """Gauge-days (``station``, ``day``) the field log calls clogged: days inside labelled ranges, or of a labelled trip.

    As for masks, a range without an end is open and one that ends before it
    starts is void.
    """
    clog = notes.where(normalize_label("label").isin(list(CLOG_LABELS)))
    ranges = clog.where("start_ts IS NOT NULL AND (end_ts IS NULL OR end_ts >= start_ts)").select("station", "start_ts", "end_ts")
    inside = (F.col("day") >= F.to_date("start_ts")) & (F.col("end_ts").isNull() | (F.col("day") <= F.to_date("end_ts")))
    ranged = gauge_days.select("station", "day").join(ranges, "station").where(inside).select("station", "day")
    trips = clog.where(F.col("start_ts").isNull() & F.col("batch_seq").isNotNull()).select("station", "batch_seq").distinct()
    trip_days = (
        observations.where(F.col("ts").isNotNull())
        .join(trips, ["station", "batch_seq"])
        .select("station", F.to_date("ts").alias("day"))
    )
    return ranged.unionByName(trip_days).distinct().withColumn("label", F.lit(1.0))


def fit_clog_model(data: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Fit the clogging classifier on labelled gauge-days and score them all.

    ``data`` has the ``features`` columns and ``label`` (1.0 clogged);
    both classes are weighted to count equally. With a boolean ``held_out``
    column, rows marked true are left out of the fit (and still scored).
    Returns ``data`` with ``score``, the fitted probability of clogging (null
    when only one class is present, as nothing can be learnt then).
    """
    train = data.where(~F.col("held_out")) if "held_out" in data.columns else data
    if train.select("label").distinct().count() < 2:
        return data.withColumn("score", F.lit(None).cast("double"))
    pos = train.select(F.avg("label")).scalar()
    weight = F.when(F.col("label") == 1, F.lit(0.5) / F.greatest(pos, F.lit(1e-6))).otherwise(
        F.lit(0.5) / F.greatest(F.lit(1.0) - pos, F.lit(1e-6))
    )
    pipe = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(features), outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol="label", weightCol="_w", regParam=0.001, maxIter=50),
        ]
    )
    model = pipe.fit(train.withColumn("_w", weight))
    scored = model.transform(data.withColumn("_w", F.lit(1.0)))
    return scored.select(*data.columns, vector_to_array("probability")[1].alias("score"))


def score_unseen_gauges(data: DataFrame) -> DataFrame:
    """Add ``score`` to gauge-days, each from a model that has seen no day of its gauge.

    Gauges are split in two by a hash of their names, and each half is scored by
    what the other half teaches, so all scores can be held against the labels.
    """
    half = F.pmod(F.xxhash64("station"), F.lit(2))
    first, second = (fit_clog_model(data.withColumn("held_out", half == k)).where("held_out").drop("held_out") for k in (0, 1))
    return first.unionByName(second)
