"""Inputs and outputs of a catchment's water balance: rain over an area, flow over a weir."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loggerlake.operators.stations import great_circle_km
from loggerlake.session import ensure_rdd_checkpoint_dir

#: Litres per second over a triangular 90 degree weir at a level of one metre.
WEIR_COEFFICIENT = 1400.0
#: Recession and largest slow share of perennial streams on porous aquifers.
RECESSION, LARGEST_SLOW_SHARE = 0.98, 0.8
#: Grid points per degree.
GRID = 100


def _gauge_orders(gauges: DataFrame) -> DataFrame:
    """``network``, ``nearest`` (gauges, nearest first) and ``points``: how many grid points see the gauges in that order.

    The grid covers the rectangle around a network's gauges. Distances count
    to the millimetre, so that points halfway between two gauges go to the
    first name.
    """

    def edge(of: Column, rounded) -> Column:
        return rounded(F.round(of * GRID, 6)).cast("bigint")

    networks = gauges.groupBy("network").agg(
        F.collect_set(F.struct("station", "lat", "lon")).alias("gauges"),
        F.sequence(edge(F.min("lat"), F.floor), edge(F.max("lat"), F.ceil)).alias("lats"),
        F.sequence(edge(F.min("lon"), F.floor), edge(F.max("lon"), F.ceil)).alias("lons"),
    )
    # Rows of the grid are spread over the tasks before their points are listed.
    rows = networks.select("network", "gauges", "lons", F.explode("lats").alias("lat")).repartition("network", "lat")
    points = rows.select("network", "gauges", (F.col("lat") / GRID).alias("lat"), F.explode("lons").alias("lon"))
    points = points.withColumn("lon", F.col("lon") / GRID)

    def distance(gauge: Column) -> Column:
        km = great_circle_km(F.col("lat"), F.col("lon"), gauge["lat"], gauge["lon"])
        return F.struct(F.round(km, 6).alias("km"), gauge["station"].alias("station"))

    order = F.array_sort(F.transform("gauges", distance))["station"]
    return points.select("network", order.alias("nearest")).groupBy("network", "nearest").agg(F.count(F.lit(1)).alias("points"))


def areal_precipitation(readings: DataFrame, gauges: DataFrame) -> DataFrame:
    """``network``, ``day``, ``gauges`` and ``area_mm``: mean daily rain over each network's whole area.

    ``readings`` has ``station``, ``ts`` and ``value``, ``gauges`` has
    ``network``, ``station``, ``lat`` and ``lon``. Every grid point takes the
    day's total of the nearest gauge that reports on that day. Which gauge that
    is depends only on the set of reporting gauges, so it is worked out once for
    each set that occurs, not for each day. Null values and stations that aren't
    in ``gauges`` are left out.
    """
    ensure_rdd_checkpoint_dir(readings.sparkSession)
    gauges = gauges.select("network", "station", "lat", "lon").where("lat IS NOT NULL AND lon IS NOT NULL").distinct()
    totals = readings.where("value IS NOT NULL").groupBy("station", F.to_date("ts").alias("day")).agg(F.sum("value").alias("total"))
    days = (
        totals.join(gauges.select("network", "station").distinct(), "station")
        .groupBy("network", "day")
        .agg(F.array_sort(F.collect_list(F.struct("station", "total"))).alias("reports"))
        .withColumn("reporting", F.col("reports")["station"])
        .checkpoint()
    )
    first = F.get(F.filter("nearest", lambda gauge: F.array_contains("reporting", gauge)), 0)
    weights = (
        days.select("network", "reporting")
        .distinct()
        .join(_gauge_orders(gauges), "network")
        .groupBy("network", "reporting", first.alias("station"))
        .agg(F.sum("points").alias("points"))
        .groupBy("network", "reporting")
        .agg(F.map_from_entries(F.collect_list(F.struct("station", "points"))).alias("points"), F.sum("points").alias("all_points"))
    )
    share = F.aggregate(
        "reports",
        F.lit(0.0),
        lambda mm, report: mm + report["total"] * F.coalesce(F.try_element_at("points", report["station"]), F.lit(0)),
    )
    total = F.col("reports")["total"]
    mean = F.greatest(F.least(share / F.col("all_points"), F.array_max(total)), F.array_min(total))
    return days.join(weights, ["network", "reporting"]).select(
        "network", "day", F.size("reports").cast("bigint").alias("gauges"), mean.alias("area_mm")
    )


def weir_discharge(levels: DataFrame) -> DataFrame:
    """Smallest, mean and largest daily flow (l/s) over a triangular weir, by station.

    ``levels`` has ``station``, ``ts`` and ``value``, the water level in metres
    above the notch. The mean is that of the flows, not the flow of the mean
    level. Null levels are left out.
    """
    flows = levels.where("value IS NOT NULL").select(
        "station", F.to_date("ts").alias("day"), (F.pow("value", F.lit(2.5)) * WEIR_COEFFICIENT).alias("flow")
    )
    daily = flows.groupBy("station", "day").agg(
        F.count(F.lit(1)).alias("readings"), F.min("flow").alias("min_flow"), F.avg("flow").alias("mean_flow"), F.max("flow").alias("max_flow")
    )
    return daily.withColumn("mean_flow", F.greatest(F.least("mean_flow", "max_flow"), "min_flow"))


def flow_components(daily: DataFrame, recession: float = RECESSION, largest_share: float = LARGEST_SLOW_SHARE) -> DataFrame:
    """Daily ``mean_flow`` split into ``slow`` groundwater flow and ``quick`` flow after rain, by station.

    The slow flow of a day follows from that of the day before: it is a straight
    function of it, but at most the whole flow. After a missing day, and on a
    station's first day, it is ``largest_share`` of the flow. Such functions can be
    joined into one of the same form, so each year is first reduced to a single
    function, these carry the flow from year to year, and the days within a year
    follow from that. No task holds more than a station's year.
    """
    scale = 1 - recession * largest_share
    keep, add = (1 - largest_share) * recession / scale, (1 - recession) * largest_share / scale
    day = F.struct("day", "mean_flow")
    years = daily.groupBy("station", F.year("day").alias("year")).agg(F.array_sort(F.collect_list(day)).alias("days"))
    by_year = Window.partitionBy("station").orderBy("year")

    def step(flow: Column, follows: Column) -> Column:
        """A day as a function of the slow flow before it: at most ``most``, else ``factor`` times it plus ``plus``."""
        return F.struct(
            F.when(follows, F.lit(keep)).otherwise(F.lit(0.0)).alias("factor"),
            F.when(follows, add * flow).otherwise(largest_share * flow).alias("plus"),
            flow.alias("most"),
        )

    def joined(first: Column, second: Column) -> Column:
        return F.struct(
            (second["factor"] * first["factor"]).alias("factor"),
            (second["factor"] * first["plus"] + second["plus"]).alias("plus"),
            F.least(second["most"], second["factor"] * first["most"] + second["plus"]).alias("most"),
        )

    def applied(to: Column, function: Column) -> Column:
        return F.least(function["most"], function["factor"] * to + function["plus"])

    def follows(item: Column, place: Column) -> Column:
        before = F.when(place == 0, F.col("last_day")).otherwise(F.get("days", place - 1)["day"])
        return F.coalesce(F.date_add(before, 1) == item["day"], F.lit(False))

    same = F.struct(F.lit(1.0).alias("factor"), F.lit(0.0).alias("plus"), F.lit(float("inf")).alias("most"))
    steps = years.withColumn("last_day", F.lag(F.element_at("days", -1)["day"]).over(by_year)).withColumn(
        "steps", F.transform("days", lambda item, place: step(item["mean_flow"], follows(item, place)))
    )
    whole = steps.withColumn("whole", F.aggregate("steps", same, joined))
    before = F.collect_list("whole").over(by_year.rowsBetween(Window.unboundedPreceding, -1))
    carried = whole.withColumn("carried", F.aggregate(before, F.lit(0.0), applied))

    def grow(slow: Column, function: Column) -> Column:
        return F.concat(slow, F.array(applied(F.element_at(slow, -1), function)))

    slow = F.slice(F.aggregate("steps", F.array("carried"), grow), F.lit(2), F.size("steps"))
    days = carried.select("station", F.explode(F.arrays_zip("days", slow.alias("slow"))).alias("at"))
    return days.select("station", "at.days.day", "at.days.mean_flow", "at.slow", (F.col("at.days.mean_flow") - F.col("at.slow")).alias("quick"))
