"""Hydrological aggregates over the merged archive.

All inputs are archive-shaped DataFrames (series key, ``ts``, ``value``).
Aggregations group by station and calendar unit, so Spark combines
partially before the shuffle; ordered work uses the bucketed helpers in
:mod:`loggerlake.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loggerlake.operators.sequence import running_total, runs
from loggerlake.schema import KEY

# Moving-window lengths for intensity-duration analysis, in minutes.
ROLLING_MINUTES = (5, 15, 60, 360, 1440)
# Exceedance probabilities (percent) of a flow duration curve.
EXCEEDANCE_PERCENTS = (1, 5, 10, 25, 50, 75, 90, 95, 99)


def rain(archive: DataFrame) -> DataFrame:
    """Non-null precipitation readings of rain gauges."""
    return archive.where(
        (F.col("source") == "rain_gauge") & (F.col("parameter") == "Precipitation") & F.col("value").isNotNull()
    )


def daily_precipitation(archive: DataFrame) -> DataFrame:
    """Total and reading count per gauge and UTC day."""
    return (
        rain(archive)
        .groupBy("station", F.to_date("ts").alias("day"))
        .agg(F.sum("value").alias("total"), F.count(F.lit(1)).alias("readings"))
    )


def monthly_precipitation(archive: DataFrame) -> DataFrame:
    """Total per gauge and month with the share of days that have data."""
    month = F.trunc(F.to_date("ts"), "month")
    agg = (
        rain(archive)
        .groupBy("station", month.alias("month"))
        .agg(F.sum("value").alias("total"), F.count_distinct(F.to_date("ts")).cast("bigint").alias("days_with_data"))
    )
    days = F.dayofmonth(F.last_day("month"))
    return agg.withColumn("coverage", F.col("days_with_data") / days)


def hourly_means(archive: DataFrame) -> DataFrame:
    """Hourly mean (sum for precipitation) and count of non-null values per series."""
    rows = archive.where(F.col("value").isNotNull())
    agg = rows.groupBy(*KEY, F.date_trunc("hour", "ts").alias("hour")).agg(
        F.avg("value").alias("_mean"), F.sum("value").alias("_sum"), F.count(F.lit(1)).alias("n")
    )
    value = F.when(F.col("parameter") == "Precipitation", F.col("_sum")).otherwise(F.col("_mean"))
    return agg.select(*KEY, "hour", value.alias("value"), "n")


def rolling_precipitation_max(archive: DataFrame, minutes: Sequence[int] = ROLLING_MINUTES) -> DataFrame:
    """Largest moving-window rain total per gauge, year and window length.

    The windows are evaluated per gauge and calendar month; each month also
    carries, as context only, the readings of the preceding longest window
    so that sums spanning a month border stay exact. One task then holds one
    gauge-month instead of a gauge's whole record.
    """
    longest_us = max(minutes) * 60_000_000
    r = rain(archive).select("station", "ts", "value", F.unix_micros("ts").alias("_us"))
    month = F.date_trunc("month", "ts")
    own = r.withColumn("_m", month).withColumn("_ctx", F.lit(False))
    # Rows within the longest window before the next month border also feed that month.
    next_m = F.date_trunc("month", F.col("ts")) + F.expr("INTERVAL 1 MONTH")
    carry = r.where(F.unix_micros(next_m) - F.col("_us") < F.lit(longest_us)).withColumn("_m", next_m).withColumn(
        "_ctx", F.lit(True)
    )
    rows = own.unionByName(carry)
    w = Window.partitionBy("station", "_m").orderBy("_us")
    # Sums are rounded to 1e-9 mm so that float noise cannot split ties between equal windows.
    sums = [
        F.round(F.sum("value").over(w.rangeBetween(-(m * 60_000_000 - 1), 0)), 9).alias(f"_s{m}") for m in minutes
    ]
    scored = rows.select("station", "ts", "_ctx", *sums).where(~F.col("_ctx"))
    long = scored.select(
        "station",
        "ts",
        F.explode(F.array(*[F.struct(F.lit(m).alias("minutes"), F.col(f"_s{m}").alias("s")) for m in minutes])).alias(
            "_w"
        ),
    )
    agg = long.groupBy("station", F.year("ts").alias("year"), F.col("_w.minutes").alias("minutes")).agg(
        F.max("_w.s").alias("max_total"),
        # Smallest (-sum, ts) is the largest sum at its earliest time.
        F.min(F.struct(-F.col("_w.s"), F.col("ts"))).alias("_first"),
    )
    return agg.select("station", "year", F.col("minutes").cast("int"), "max_total", F.col("_first.ts").alias("end_ts"))


def _apart(seconds: float) -> Callable[[Column, Column], Column]:
    """Whether two readings lie more than ``seconds`` apart."""
    return lambda before, row: F.unix_seconds(row["ts"]) - F.unix_seconds(before["ts"]) > int(seconds)


def rain_events(archive: DataFrame, dry_hours: float = 6) -> DataFrame:
    """Rain events per gauge: wet readings split by at least ``dry_hours`` without rain."""
    wet = rain(archive).where(F.col("value") > 0).select("station", "ts", "value")
    measures = {
        "total": (F.sum("value"), F.sum("total")),
        "peak": (F.max("value"), F.max("peak")),
        "wet_readings": (F.count(F.lit(1)), F.sum("wet_readings")),
    }
    return runs(wet, ["station"], _apart(dry_hours * 3600), measures)


def interflow_events(archive: DataFrame, max_gap_hours: float = 2) -> DataFrame:
    """Runs of positive water height at level loggers separated by more than ``max_gap_hours``."""
    wet = archive.where(
        (F.col("source") == "level")
        & (F.col("parameter") == "water_height")
        & F.col("value").isNotNull()
        & (F.col("value") > 0)
    ).select("station", "ts", "value")
    measures = {"peak": (F.max("value"), F.max("peak")), "readings": (F.count(F.lit(1)), F.sum("readings"))}
    return runs(wet, ["station"], _apart(max_gap_hours * 3600), measures)


def rain_before_events(events: DataFrame, archive: DataFrame, catalog: DataFrame, hours: float = 24) -> DataFrame:
    """Mean rain over a network's gauges in the ``hours`` before each event start.

    Each event is expanded to the (at most two) calendar days its look-back
    window touches and meets only its network's rain readings of those days,
    an equi-join on (network, day) followed by the exact time condition.
    """
    stations = catalog.select("station", "source", "network").distinct()
    level_net = stations.where(F.col("source") == "level").select("station", "network")
    gauges = stations.where(F.col("source") == "rain_gauge").select(F.col("station").alias("gauge"), "network")
    n_gauges = gauges.groupBy("network").agg(F.count(F.lit(1)).alias("gauges"))
    ev = events.select("station", "start_ts").join(level_net, "station", "left")
    r = rain(archive).select(F.col("station").alias("gauge"), "ts", "value").join(gauges, "gauge")
    lo = F.col("start_ts") - F.expr(f"INTERVAL {int(hours * 3600)} SECONDS")
    r_day = r.withColumn("_d", F.to_date("ts"))
    ev_days = ev.withColumn("_lo", lo).withColumn(
        "_d", F.explode(F.sequence(F.to_date("_lo"), F.to_date("start_ts")))
    )
    joined = ev_days.join(r_day, ["network", "_d"]).where((F.col("ts") >= F.col("_lo")) & (F.col("ts") < F.col("start_ts")))
    totals = joined.groupBy("station", "start_ts").agg(F.sum("value").alias("_rain"))
    out = ev.join(n_gauges, "network", "left").join(totals, ["station", "start_ts"], "left")
    rain_24h = F.when(F.col("gauges").isNull() | (F.col("gauges") == 0), F.lit(None).cast("double")).otherwise(
        F.coalesce(F.col("_rain"), F.lit(0.0)) / F.col("gauges")
    )
    return out.select(
        "station", "start_ts", F.coalesce(F.col("gauges"), F.lit(0)).cast("bigint").alias("gauges"), rain_24h.alias("rain_24h")
    )


def wettest_days(daily: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest daily totals per gauge (ties by earlier day)."""
    w = Window.partitionBy("station").orderBy(F.col("total").desc(), F.col("day").asc())
    ranked = daily.withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select("station", F.col("rank").cast("int"), "day", "total")


def flow_duration_curve(archive: DataFrame, percents: Sequence[int] = EXCEEDANCE_PERCENTS) -> DataFrame:
    """Exceedance levels of each pressure station's water level.

    The value reached or exceeded by p percent of readings is the one at
    position ceil(p/100 n) in descending order, i.e. ascending rank
    n - ceil(p/100 n) + 1. ``percentile_disc`` would need all values of a
    station in one task; instead the frequencies of the distinct values are
    added up over value ranges, and the wanted ranks are looked up among them.
    """
    wl = archive.where((F.col("source") == "pressure") & (F.col("parameter") == "wl") & F.col("value").isNotNull())
    freq = wl.groupBy("station", "value").agg(F.count(F.lit(1)).alias("c"))
    cum = running_total(freq, ["station"], [F.col("value").desc()], F.col("c"), "_hi")
    cum = cum.withColumn("_lo", F.col("_hi") - F.col("c") + 1)
    n = cum.groupBy("station").agg(F.sum("c").alias("n"))
    ps = n.select("station", "n", F.explode(F.array(*[F.lit(p) for p in percents])).alias("p"))
    ps = ps.withColumn("_pos", F.ceil(F.col("p") * F.col("n") / F.lit(100)).cast("bigint"))
    hit = ps.join(cum, "station").where((F.col("_pos") >= F.col("_lo")) & (F.col("_pos") <= F.col("_hi")))
    return hit.select("station", F.col("p").cast("int"), F.col("value").alias("level"), F.col("n").cast("bigint"))


def frost_days(archive: DataFrame) -> DataFrame:
    """Daily air temperature range per gauge, with days below zero marked."""
    t = archive.where(
        (F.col("source") == "rain_gauge") & (F.col("parameter") == "Temperature") & F.col("value").isNotNull()
    )
    agg = t.groupBy("station", F.to_date("ts").alias("day")).agg(F.min("value").alias("t_min"), F.max("value").alias("t_max"))
    return agg.select(
        "station", "day", "t_min", "t_max", (F.col("t_max") - F.col("t_min")).alias("t_range"), (F.col("t_min") < 0).alias("frost")
    )


def climatology(archive: DataFrame) -> DataFrame:
    """Mean per series by month of year and hour of day."""
    rows = archive.where(F.col("value").isNotNull())
    return rows.groupBy(*KEY, F.month("ts").alias("month"), F.hour("ts").alias("hour")).agg(
        F.avg("value").alias("mean"), F.count(F.lit(1)).alias("n")
    )


def daily_anomaly(archive: DataFrame) -> DataFrame:
    """Standardised anomaly of each daily mean against that series' month climate."""
    daily = (
        archive.where(F.col("value").isNotNull())
        .groupBy(*KEY, F.to_date("ts").alias("day"))
        .agg(F.avg("value").alias("daily_mean"))
        .withColumn("_m", F.month("day"))
    )
    clim = daily.groupBy(*KEY, "_m").agg(
        F.avg("daily_mean").alias("_mu"), F.stddev_pop("daily_mean").alias("_sd"), F.count(F.lit(1)).alias("_n")
    )
    out = daily.join(clim, [*KEY, "_m"])
    z = F.when((F.col("_sd") > 0) & (F.col("_n") > 1), (F.col("daily_mean") - F.col("_mu")) / F.col("_sd"))
    return out.select(*KEY, "day", "daily_mean", z.alias("z"))


def gauge_networks(catalog: DataFrame) -> DataFrame:
    """Rain gauge stations with their network."""
    return catalog.where(F.col("source") == "rain_gauge").select("station", "network").distinct()


def clogging_suspects(daily: DataFrame, catalog: DataFrame, wet_mm: float = 5.0) -> DataFrame:
    """Dry gauge-days while most other gauges of the network were wet.

    Each network-day is reduced once to its gauge count, wet count and
    sorted totals (at most one entry per gauge of the network), and dry
    gauge-days look that summary up; no gauge pairs are formed.
    """
    d = daily.join(gauge_networks(catalog), "station")
    per_day = d.groupBy("network", "day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("total") >= wet_mm).alias("_wet"),
        F.array_sort(F.collect_list("total")).alias("_totals"),
    )
    dry = d.where(F.col("total") == 0).select("station", "network", "day", "total")
    j = dry.join(per_day, ["network", "day"])
    # The others' totals: the day's totals without one entry equal to this gauge's own 0.
    pos = F.array_position("_totals", F.col("total"))
    rest = F.concat(F.slice("_totals", 1, pos - 1), F.slice("_totals", pos + 1, F.size("_totals")))
    m = F.size("_rest")
    median = F.when(m == 0, F.lit(None).cast("double")).when(
        m % 2 == 1, F.get("_rest", (m / 2).cast("int"))
    ).otherwise((F.get("_rest", (m / 2).cast("int") - 1) + F.get("_rest", (m / 2).cast("int"))) / 2)
    out = j.withColumn("_rest", F.when(pos > 0, rest).otherwise(F.col("_totals"))).select(
        "station",
        "day",
        (F.col("_n") - 1).cast("bigint").alias("others"),
        # This gauge is dry, so every wet gauge of the day is another one.
        F.col("_wet").cast("bigint").alias("wet_others"),
        median.alias("median_others"),
    )
    return out.where((F.col("others") >= 2) & (F.col("wet_others") * 2 > F.col("others")))


def gauge_pair_correlation(daily: DataFrame, catalog: DataFrame, min_days: int = 10) -> DataFrame:
    """Pearson correlation of daily totals for each pair of gauges in a network."""
    d = daily.join(gauge_networks(catalog), "station").select("station", "network", "day", "total")
    a = d.select(F.col("station").alias("station_a"), "network", "day", F.col("total").alias("x"))
    b = d.select(F.col("station").alias("station_b"), "network", "day", F.col("total").alias("y"))
    pairs = a.join(b, ["network", "day"]).where(F.col("station_a") < F.col("station_b"))
    agg = pairs.groupBy("network", "station_a", "station_b").agg(
        F.count(F.lit(1)).alias("days"),
        F.covar_pop("x", "y").alias("_cov"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
    )
    pearson = F.try_divide(F.col("_cov"), F.sqrt(F.col("_vx") * F.col("_vy")))
    r = F.when((F.col("days") >= min_days) & (F.col("_vx") > 0) & (F.col("_vy") > 0), pearson)
    # Gauge pairs of a network that never share a day still get a row.
    g = gauge_networks(catalog)
    all_pairs = (
        g.select(F.col("station").alias("station_a"), "network")
        .join(g.select(F.col("station").alias("station_b"), "network"), "network")
        .where(F.col("station_a") < F.col("station_b"))
    )
    out = all_pairs.join(agg, ["network", "station_a", "station_b"], "left")
    return out.select(
        "network", "station_a", "station_b", F.coalesce(F.col("days"), F.lit(0)).cast("bigint").alias("days"), r.alias("r")
    )


def double_mass_curve(daily: DataFrame, catalog: DataFrame) -> DataFrame:
    """Cumulative rain of each gauge against the cumulative mean of its network.

    On every day a gauge reports, the network mean is the mean daily total of
    the network's gauges that reported that day. A gauge whose ratio of the
    two running sums bends away from its long-run value has started to
    over- or under-catch (clogging, a moved or shaded funnel). Running sums
    are windows per gauge over days, a few thousand rows per gauge.
    """
    d = daily.join(gauge_networks(catalog), "station")
    mean = d.groupBy("network", "day").agg(F.avg("total").alias("network_mean"), F.count(F.lit(1)).alias("gauges"))
    j = d.join(mean, ["network", "day"])
    w = Window.partitionBy("station").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    out = j.select(
        "network",
        "station",
        "day",
        "total",
        "network_mean",
        F.col("gauges").cast("bigint").alias("gauges"),
        F.sum("total").over(w).alias("cum_station"),
        F.sum("network_mean").over(w).alias("cum_network"),
    )
    return out.withColumn("ratio", F.try_divide(F.col("cum_station"), F.nullif(F.col("cum_network"), F.lit(0.0))))
