"""Station lookups: nearest gauges, station aliases and overlapping field-log ranges.

None of these forms all pairs of a group. Nearest gauges are searched in
growing squares of a latitude/longitude grid until the best distance found
is provably shorter than any point outside the square; overlapping ranges
meet through an equi-join on (station, day) and each pair is kept only on
the day its overlap begins; alias chains are followed one edge per round.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loggerlake.session import ensure_rdd_checkpoint_dir

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Haversine distance on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = p2 - p1, F.radians(lon2) - F.radians(lon1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.least(F.sqrt(a), F.lit(1.0)))


def _outside_bound_km(lat: Column, lon: Column, ring: int, deg: float) -> Column:
    """Shortest distance from a point to anything outside its (2 ring + 1)-cell search square."""
    i, j = F.floor(lat / deg), F.floor(lon / deg)
    dlat = F.least(lat - (i - ring) * deg, (i + ring + 1) * deg - lat)
    dlon = F.least(lon - (j - ring) * deg, (j + ring + 1) * deg - lon)
    lat_km = F.radians(dlat) * EARTH_RADIUS_KM
    lon_rad = F.radians(F.least(dlon, F.lit(90.0)))
    lon_km = F.asin(F.least(F.cos(F.radians(lat)) * F.sin(lon_rad), F.lit(1.0))) * EARTH_RADIUS_KM
    return F.least(lat_km, lon_km)


# Grid levels of the nearest-station search: cell size in degrees (dividing 360) and
# the square sizes tried at that level. The last square covers the whole globe.
SEARCH_LEVELS = ((0.25, (1, 2, 4, 8)), (4.0, (1, 2, 4, 8)), (60.0, (3,)))


def nearest(points: DataFrame, targets: DataFrame, levels=SEARCH_LEVELS) -> DataFrame:
    """For each point (``station, lat, lon``) the nearest target (``gauge, lat, lon``), ties by name.

    Targets are bucketed into grid cells (longitude wrapping around); each
    round joins the still unresolved points, spread over the cells of a
    square around them, with the targets of those cells, and resolves a
    point once its best distance is at most the distance to the square's
    border. Squares grow, then the grid coarsens; the last square spans the
    globe, so every point is resolved by cell equi-joins only.
    """
    pending = points.select("station", "lat", "lon")
    found: DataFrame | None = None
    last = (levels[-1][0], levels[-1][1][-1])
    for deg, rings in levels:
        n_lon = int(round(360 / deg))
        cells = targets.select(
            "gauge",
            F.col("lat").alias("_glat"),
            F.col("lon").alias("_glon"),
            F.floor(F.col("lat") / deg).alias("_i"),
            F.pmod(F.floor(F.col("lon") / deg), F.lit(n_lon)).alias("_j"),
        )
        for ring in rings:
            offsets = F.sequence(F.lit(-ring), F.lit(ring))
            square = F.flatten(
                F.transform(offsets, lambda di: F.transform(offsets, lambda dj: F.struct(di.alias("di"), dj.alias("dj"))))
            )
            around = pending.select(
                "station",
                "lat",
                "lon",
                F.explode(
                    F.transform(
                        square,
                        lambda o: F.struct(
                            (F.floor(F.col("lat") / deg) + o["di"]).alias("i"),
                            F.pmod(F.floor(F.col("lon") / deg) + o["dj"], F.lit(n_lon)).alias("j"),
                        ),
                    )
                ).alias("_c"),
            )
            cand = around.join(cells, (F.col("_c.i") == F.col("_i")) & (F.col("_c.j") == F.col("_j")))
            cand = cand.withColumn("km", great_circle_km(F.col("lat"), F.col("lon"), F.col("_glat"), F.col("_glon")))
            best = cand.groupBy("station", "lat", "lon").agg(F.min(F.struct("km", "gauge")).alias("_b"))
            final = (deg, ring) == last
            bound = F.lit(float("inf")) if final else _outside_bound_km(F.col("lat"), F.col("lon"), ring, deg)
            done = best.where(F.col("_b.km") <= bound).select(
                "station", F.col("_b.gauge").alias("gauge"), F.col("_b.km").alias("km")
            ).checkpoint()
            found = done if found is None else found.unionByName(done)
            pending = pending.join(done.select("station"), "station", "left_anti").checkpoint()
            if pending.isEmpty():
                return found
    return found


def nearest_gauge(catalog: DataFrame) -> DataFrame:
    """For every station that is not a rain gauge, the nearest rain gauge and its distance in km."""
    st = catalog.select("station", "source", "lat", "lon").distinct()
    points = st.where(F.col("source") != "rain_gauge").select("station", "lat", "lon").distinct()
    gauges = st.where(F.col("source") == "rain_gauge").select(F.col("station").alias("gauge"), "lat", "lon").distinct()
    ensure_rdd_checkpoint_dir(catalog.sparkSession)
    return nearest(points, gauges)


def _norm(c: Column | str) -> Column:
    return F.lower(F.trim(F.col(c) if isinstance(c, str) else c))


def _catalogue_names(catalog: DataFrame) -> DataFrame:
    """``_k`` and ``_names``: all spellings of a catalogue station's name that are alike without case and outer spaces."""
    return catalog.groupBy(_norm("station").alias("_k")).agg(F.collect_set("station").alias("_names"))


def _only_one(names: Column) -> Column:
    return F.when(F.size(names) == 1, F.get(names, 0))


def resolve_station_alias(notes: DataFrame, aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each field note's station text mapped to a catalogue station (null when unknown or ambiguous).

    The text is compared without case and surrounding spaces with the
    catalogue names first, then with direct aliases of catalogue stations;
    a text or alias that fits several stations resolves to nothing.
    """
    cat = _catalogue_names(catalog)
    direct = aliases.select(_norm("alias").alias("_alias"), _norm("station").alias("_k")).join(cat, "_k")
    by_alias = direct.groupBy(F.col("_alias").alias("_k")).agg(F.array_distinct(F.flatten(F.collect_set("_names"))).alias("_targets"))
    n = notes.select("note_id", "station", _norm("station").alias("_k"))
    j = n.join(cat, "_k", "left").join(by_alias, "_k", "left")
    resolved = F.when(F.col("_names").isNotNull(), _only_one(F.col("_names"))).otherwise(_only_one(F.col("_targets")))
    return j.select("note_id", "station", resolved.alias("resolved"))


def resolve_alias_chains(aliases: DataFrame, catalog: DataFrame) -> DataFrame:
    """Follow alias → station edges until a catalogue station is reached.

    Every chain stops at a catalogue name, a dead end, a fork (an alias with
    two different targets) or a loop. Each round appends to a chain what the
    alias at its end has already reached, so chains double in length and the
    rounds grow with the logarithm of the longest; what is still open after as
    many rounds as all aliases in one chain would need is a loop.
    """
    edges = aliases.select(_norm("alias").alias("alias"), _norm("station").alias("cur")).distinct()
    step = edges.groupBy("alias").agg(F.max("cur").alias("cur"), (F.count(F.lit(1)) > 1).alias("fork"))
    names = _catalogue_names(catalog)
    cat = names.select(F.col("_k").alias("cur"), _only_one(F.col("_names")).alias("final"), F.lit(True).alias("named"))
    ensure_rdd_checkpoint_dir(aliases.sparkSession)
    ended = F.col("fork") | F.coalesce("named", F.lit(False)) | F.col("cur").isNull()
    state = (
        step.join(cat, "cur", "left")
        .select("alias", "cur", F.when(~F.col("fork"), F.col("final")).alias("final"), F.lit(1).alias("hops"), ended.alias("ended"))
        .checkpoint()
    )
    for _ in range(state.count().bit_length()):
        if state.where("NOT ended").isEmpty():
            break
        beyond = state.select(
            F.col("alias").alias("cur"), F.col("cur").alias("_cur"), F.col("final").alias("_final"), F.col("hops").alias("_hops"), F.col("ended").alias("_ended")
        )
        on = F.col("ended")
        state = (
            state.join(beyond, "cur", "left")
            .select(
                "alias",
                F.when(on, F.col("cur")).otherwise(F.col("_cur")).alias("cur"),
                F.when(on, F.col("final")).otherwise(F.col("_final")).alias("final"),
                F.when(on, F.col("hops")).otherwise(F.col("hops") + F.coalesce("_hops", F.lit(0))).alias("hops"),
                (on | F.coalesce("_ended", F.lit(True))).alias("ended"),
            )
            .checkpoint()
        )
    return state.select("alias", "final", F.when(F.col("final").isNotNull(), F.col("hops")).cast("int").alias("hops"))

def overlapping_notes(notes: DataFrame, actions: tuple[str, ...] = ("mask", "flag")) -> DataFrame:
    """Pairs of range notes on one station whose [start, end) ranges intersect.

    Each note is spread over the days it covers (open ranges up to the
    latest note start, the last day an overlap can begin), notes meet on
    (station, day), and a pair is kept only on the day its overlap begins,
    so it appears once and only notes active on the same day are compared.
    """
    n = notes.where(
        F.col("action").isin(list(actions))
        & F.col("start_ts").isNotNull()
        & (F.col("end_ts").isNull() | (F.col("end_ts") >= F.col("start_ts")))
    ).select("note_id", "station", "parameter", "start_ts", "end_ts")
    last_start = n.select(F.max("start_ts")).scalar()
    stop = F.least(F.coalesce(F.to_date("end_ts"), F.to_date(last_start)), F.to_date(last_start))
    days = n.withColumn("day", F.explode(F.sequence(F.to_date("start_ts"), F.greatest(stop, F.to_date("start_ts")))))
    a = days.select(*[F.col(c).alias(f"a_{c}") for c in days.columns])
    b = days.select(*[F.col(c).alias(f"b_{c}") for c in days.columns])
    pairs = a.join(b, (F.col("a_station") == F.col("b_station")) & (F.col("a_day") == F.col("b_day")))
    pairs = pairs.where(F.col("a_note_id") < F.col("b_note_id"))
    pairs = pairs.where(
        F.col("a_parameter").isNull() | F.col("b_parameter").isNull() | (F.col("a_parameter") == F.col("b_parameter"))
    )
    o_start = F.greatest("a_start_ts", "b_start_ts")
    o_end = F.least("a_end_ts", "b_end_ts")
    opens = o_end.isNull() | (o_start < o_end)
    pairs = pairs.where(opens & (F.to_date(o_start) == F.col("a_day")))
    return pairs.select(
        F.col("a_station").alias("station"),
        F.col("a_note_id").alias("note_a"),
        F.col("b_note_id").alias("note_b"),
        o_start.alias("overlap_start"),
        o_end.alias("overlap_end"),
    )
