"""Station lookups against their result SQL and hand-made cases."""

import pytest

from loggerlake.operators import stations as ST
from loggerlake.plans import station_jobs as J
from tests.support import assert_same

CASES = [
    (J.nearest_gauge, J.NEAREST_GAUGE_SQL),
    (J.resolve_station_alias, J.RESOLVE_STATION_ALIAS_SQL),
    (J.resolve_alias_chains, J.RESOLVE_ALIAS_CHAINS_SQL),
    (J.overlapping_field_notes, J.OVERLAPPING_FIELD_NOTES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["root", "odd_root"])
def test_job_matches_sql(spark, request, which, job, sql):
    folder = request.getfixturevalue(which)
    assert_same(job(spark, folder), sql, folder)


def test_nearest_across_the_date_line_and_far_away(spark):
    # Made-up coordinates: one point next to the date line, one far from every target.
    points = spark.createDataFrame([("east", 10.0, 179.9), ("lonely", -60.0, 0.0)], "station string, lat double, lon double")
    targets = spark.createDataFrame(
        [("west", 10.0, -179.95), ("near", 10.0, 179.0), ("north", 60.0, 10.0)], "gauge string, lat double, lon double"
    )
    got = {r["station"]: r["gauge"] for r in ST.nearest(points, targets).collect()}
    assert got == {"east": "west", "lonely": "north"}


def test_alias_chains_forks_loops_and_dead_ends(spark):
    catalog = spark.createDataFrame([("Alpha",), ("Beta",)], "station string")
    # Made-up alias rows.
    aliases = spark.createDataFrame(
        [
            ("a1", "Alpha", "file_name"), ("a2", "A1 ", "renamed"), ("a3", "a2", "renamed"),
            ("f", "Alpha", "typo"), ("f", "Beta", "typo"),
            ("x", "y", "renamed"), ("y", "x", "renamed"), ("z", "nowhere", "renamed"), ("a1", "alpha", "file_name"),
        ],
        "alias string, station string, kind string",
    )
    got = {r["alias"]: (r["final"], r["hops"]) for r in ST.resolve_alias_chains(aliases, catalog).collect()}
    assert got == {
        "a1": ("Alpha", 1), "a2": ("Alpha", 2), "a3": ("Alpha", 3), "f": (None, None),
        "x": (None, None), "y": (None, None), "z": (None, None),
    }


def test_names_that_fit_several_stations_resolve_to_nothing(spark):
    # Made-up names: one catalogue name in two spellings, and an alias of it.
    catalog = spark.createDataFrame([("Spring",), ("SPRING",), ("Alpha",), ("Alpha",)], "station string")
    aliases = spark.createDataFrame([("s", "spring", "typo"), ("a", "Alpha", "typo"), ("a", " alpha", "typo"), ("spring", "Alpha", "typo")], "alias string, station string, kind string")
    notes = spark.createDataFrame([(1, "spring "), (2, "S"), (3, "a"), (4, "ALPHA"), (5, "x")], "note_id bigint, station string")
    got = sorted((r["note_id"], r["resolved"]) for r in ST.resolve_station_alias(notes, aliases, catalog).collect())
    assert got == [(1, None), (2, None), (3, "Alpha"), (4, "Alpha"), (5, None)]
    chains = {r["alias"]: (r["final"], r["hops"]) for r in ST.resolve_alias_chains(aliases.where("alias <> 'spring'"), catalog).collect()}
    assert chains == {"s": (None, None), "a": ("Alpha", 1)}
