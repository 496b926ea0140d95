"""Tables that change together: a delivery is stored whole or not at all."""

from __future__ import annotations

import pytest

from paddock import session
from paddock.plans import loads
from paddock.sources.feeds import FEEDS

FIRST, SECOND, THIRD = "2026-03-01", "2026-03-08", "2026-03-15"


def feeds(spark, results: list[tuple], races: list[tuple]) -> dict:
    """Small feeds; results are (result_id, race_id, driver_id, position, points, file_date)."""
    rows = {
        "circuits": [(1, "ring", "Ring", "Town", "Land", 1.0, 2.0, 3, None)],
        "constructors": [(1, "team", "Team", "Landish", None)],
        "races": [(i, season, 1, 1, f"Race {i}", f"{season}-05-01", "14:00:00", None, day) for i, season, day in races],
        "drivers": [(i, f"d{i}", i, None, ("Driver", str(i)), None, "Landish", None, FIRST) for i in (1, 2)],
        "results": [
            (i, race, driver, 1, None, 1, position, str(position), position, points, 50, *[None] * 7, day)
            for i, race, driver, position, points, day in results
        ],
    }
    return {name: spark.createDataFrame(r, FEEDS[name].schema) for name, r in rows.items()}


# Race 10 moves from 2020 to 2021 in the second delivery, race 11 stays. The
# third delivery brings another race of 2020.
RACES = [(10, 2020, FIRST), (11, 2020, FIRST), (12, 2020, FIRST), (10, 2021, SECOND)]
RESULTS = [
    (1, 10, 1, 1, 25.0, FIRST), (2, 11, 1, 3, 7.0, FIRST), (3, 10, 2, 2, 18.0, FIRST),
    (1, 10, 1, 1, 25.0, SECOND), (3, 10, 2, None, None, SECOND),
    (4, 12, 1, 9, 1.0, THIRD), (2, 11, 1, 3, 7.0, THIRD),
]


@pytest.fixture
def load(spark):
    session.prepare(spark)
    return loads.UpsertLoad(loads.Layout.create(spark, "versions"), loads.Deliveries(feeds(spark, RESULTS, RACES)))


def points(table, *columns) -> dict:
    return {tuple(r[c] for c in columns): r["total_points"] for r in table.collect()}


def test_a_race_that_changes_season(load):
    load.run()
    standings = points(load.table("driver_standings", presentation=True), "driver_name", "race_year")
    assert standings == {("Driver 1", 2020): 8.0, ("Driver 2", 2020): 18.0, ("Driver 1", 2021): 25.0, ("Driver 2", 2021): None}
    summary = points(load.table("season_summary", presentation=True), "driver_name", "race_year")
    assert summary == standings


def test_the_summary_follows_a_race_out_of_its_season(load):
    load.run(until=SECOND)
    summary = points(load.table("season_summary", presentation=True), "driver_name", "race_year")
    assert summary["Driver 1", 2020] == 7.0


def test_one_pass_standings_equal_the_load(load, spark):
    from paddock.plans import asof

    load.run()
    raw = load.deliveries.raw
    dims = (raw["results"], raw["races"], raw["drivers"], load.current("circuits"), load.current("constructors"))
    produced = asof.produced_wide_rows(*dims)
    merged = asof.driver_standings_upsert(produced, asof.refreshed_seasons(raw["results"], raw["races"]))
    stored = load.table("driver_standings", presentation=True)
    assert sorted(map(str, merged.collect())) == sorted(map(str, stored.select(*merged.columns).collect()))
    merged, stored = asof.season_summary_upsert(produced), load.table("season_summary", presentation=True)
    assert sorted(map(str, merged.collect())) == sorted(map(str, stored.select(*merged.columns).collect()))


def test_rejected_rows_are_kept_and_repeated_keys_refused(spark):
    rows = [(1, 10, 1, 1, 25.0, FIRST), (None, 10, 2, 2, 18.0, FIRST)]
    load = loads.UpsertLoad(loads.Layout.create(spark, "rejected"), loads.Deliveries(feeds(spark, rows, RACES)))
    load.run(until=FIRST)
    (kept,) = load.table("quarantine").collect()
    assert (kept["feed"], kept["file_date"]) == ("results", FIRST) and '"points":18.0' in kept["row"]
    twice = [(1, 10, 1, 1, 25.0, FIRST), (1, 10, 2, 2, 18.0, FIRST)]
    load = loads.UpsertLoad(loads.Layout.create(spark, "twice"), loads.Deliveries(feeds(spark, twice, RACES)))
    with pytest.raises(ValueError, match="repeated keys"):
        load.run()
    assert not load.store.tables


def test_clean_up_keeps_the_latest_versions_readable(load, spark):
    load.run()
    store = load.store
    kept = [sorted(map(str, v.read("processed/results").collect())) for v in store.latest(2)]
    assert store.clean_up(keep=2) > 0 and store.clean_up(keep=2) == 0
    assert [sorted(map(str, v.read("processed/results").collect())) for v in store.latest(2)] == kept
    used = {f for v in store.latest(2) for t in v.tables.values() for f in t.files.values()}
    for pattern in ("processed/results/load=*/race_bucket=*", "presentation/race_results/load=*/race_year=*"):
        left = {path.split(f"{store.root.removeprefix('file:')}/")[1] for path in store.folders(pattern)}
        assert left and left <= used


def test_stored_tables_are_found_by_sql(load, spark):
    load.run(until=FIRST)
    load.register()
    assert spark.sql(f"SELECT sum(points) FROM {load.layout.presentation_db}.race_results WHERE race_year = 2020").first()[0] == 50.0
    assert spark.table(f"{load.layout.processed_db}.circuits").count() == 1
