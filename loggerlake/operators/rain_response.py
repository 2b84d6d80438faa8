"""How the water at level loggers follows the rain of the hours and days before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Hours ago at which the spans of earlier rain begin and end.
LAG_EDGES = (0, 1, 2, 3, 4, 6, 8, 10, 12, 16, 20, 24, 36, 48, 72, 168)
#: Share of a logger's events, the latest ones, that its fit never sees.
HELD_OUT_SHARE = 0.25
_RIDGE = 10.0


def rain_by_lag(rain: DataFrame) -> DataFrame:
    """``network``, ``hour`` and ``lags``: the network's rain in each span of ``LAG_EDGES`` up to that hour, the hour included.

    ``rain`` has ``network``, ``station``, ``ts`` and ``value``. A network's rain is
    the median of its gauges, so that a clogged one changes little. Hours
    without any reading count as dry for later hours and get no row.
    """
    hours = (
        rain.dropna(subset=["network", "station", "ts", "value"])
        .groupBy("network", "station", F.date_trunc("hour", "ts").alias("hour"))
        .agg(F.sum("value").alias("mm"))
        .groupBy("network", "hour")
        .agg(F.median("mm").alias("mm"))
    )
    # one row an hour and network, so a window holds some 8,800 rows a year
    by_hour = Window.partitionBy("network").orderBy((F.unix_seconds("hour") / 3600).cast("bigint"))
    spans = [F.coalesce(F.sum("mm").over(by_hour.rangeBetween(1 - b, -a)), F.lit(0.0)) for a, b in zip(LAG_EDGES, LAG_EDGES[1:])]
    return hours.select("network", "hour", F.array(*spans).alias("lags"))


def _responses(hours: pd.DataFrame) -> pd.DataFrame:
    """One logger's events with the peaks that its response to rain gives."""
    events = hours.groupby("start_ts", as_index=False).agg(network=("network", "first"), peak=("peak", "first"))
    events = events.sort_values("start_ts", ignore_index=True)
    events["held_out"] = events.index >= np.ceil(len(events) * (1 - HELD_OUT_SHARE))
    events["predicted_peak"], events["delay_h"] = np.nan, pd.array([None] * len(events), dtype="Int32")
    events.insert(0, "station", hours["station"].iloc[0])
    known = hours[hours["lags"].notna()].merge(events[["start_ts", "held_out"]], on="start_ts")
    seen = (~known["held_out"] & known["height"].notna()).to_numpy(dtype=bool)
    spans = len(LAG_EDGES) - 1
    if seen.sum() <= 2 * spans:
        return events
    x = np.column_stack([np.vstack(known["lags"].to_list()), np.ones(len(known))])
    ridge = np.diag([_RIDGE] * spans + [1e-9])
    weights = np.linalg.solve(x[seen].T @ x[seen] + ridge, x[seen].T @ known["height"].to_numpy(dtype=float)[seen])
    peaks = known.assign(level=np.maximum(x @ weights, 0)).groupby("start_ts")["level"].max()
    events["predicted_peak"] = events["start_ts"].map(peaks)
    events["delay_h"] = pd.array([LAG_EDGES[int(np.argmax(weights[:spans]))]] * len(events), dtype="Int32")
    return events


def event_peaks(events: DataFrame, levels: DataFrame, rain: DataFrame) -> DataFrame:
    """Predict each event's highest water from the rain before and during it.

    ``events`` has ``network``, ``station``, ``start_ts``, ``end_ts`` and ``peak``;
    ``levels`` has ``station``, ``ts`` and ``value``. For each logger, the height in an
    hour is fitted as a weighted sum of the rain in the spans before it.
    Returns ``station``, ``network``, ``start_ts``, ``peak``, ``held_out`` (whether the fit
    left the event out), ``predicted_peak`` and ``delay_h``, the hours after which
    rain raises the water most. The last two are null for a logger with too
    few hours of water to learn from, and the peak where no gauge was read.

    A task holds one logger's hours with water, at most 8,800 a year.
    """
    hour = F.explode(F.sequence(F.date_trunc("hour", "start_ts"), F.date_trunc("hour", "end_ts"), F.expr("INTERVAL 1 HOUR")))
    heights = levels.groupBy("station", F.date_trunc("hour", "ts").alias("hour")).agg(F.max("value").alias("height"))
    hours = (
        events.select("network", "station", "start_ts", "peak", hour.alias("hour"))
        .join(heights, ["station", "hour"], "left")
        .join(rain_by_lag(rain), ["network", "hour"], "left")
    )
    return hours.groupBy("station").applyInPandas(
        _responses,
        "station string, network string, start_ts timestamp, peak double, held_out boolean, predicted_peak double, delay_h int",
    )
