"""Standings and leaderboards on a small invented season set, with ties,
null positions and points, a driver changing team and a tenth place."""

from __future__ import annotations

import pytest

from paddock.plans import marts

WIDE = [
    # race_id, race_year, race_name, driver, team, position, points, batch
    (1, 2020, "Alpha", "A", "X", 1, 25.0, "b1"),
    (1, 2020, "Alpha", "B", "Y", 2, 18.0, "b1"),
    (2, 2021, "Alpha", "A", "X", 1, 25.0, "b1"),
    (2, 2021, "Alpha", "B", "Y", 2, 12.5, "b1"),
    (2, 2021, "Alpha", "C", "Y", 9, 2.0, "b1"),
    (2, 2021, "Alpha", "D", "X", 10, 1.0, "b1"),
    (3, 2021, "Beta", "A", "X", None, 0.0, "b2"),
    (3, 2021, "Beta", "B", "Y", 2, 12.5, "b2"),
    (3, 2021, "Beta", "C", "X", 9, 2.0, "b2"),
    (3, 2021, "Beta", "E", "Y", None, None, "b2"),
]
SCHEMA = "race_id BIGINT, race_year INT, race_name STRING, driver_name STRING, constructor_name STRING, position INT, points DOUBLE, file_date STRING"


@pytest.fixture(scope="module")
def wide(spark):
    df = spark.createDataFrame(WIDE, SCHEMA)
    return df.withColumn("nationality", df.race_year * 0 + 1)


def tuples(df, cols, where=None):
    if where is not None:
        df = df.where(where)
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_season_summary(wide):
    out = marts.driver_season_summary(wide)
    assert tuples(out, ["driver_name", "total_races", "total_points", "rank"], "race_year = 2021") == [
        ("A", 2, 25.0, 1), ("B", 2, 25.0, 1), ("C", 2, 4.0, 3), ("D", 1, 1.0, 4), ("E", 1, None, 5)
    ]


def test_driver_standings(wide):
    out = marts.driver_standings(wide)
    assert tuples(out, ["driver_name", "constructor_name", "total_points", "wins", "rank"], "race_year = 2020") == [
        ("A", "X", 25.0, 1, 1), ("B", "Y", 18.0, 0, 2)
    ]
    assert tuples(out, ["driver_name", "constructor_name", "total_points", "wins", "rank"], "race_year = 2021") == [
        ("A", "X", 25.0, 1, 1), ("B", "Y", 25.0, 0, 2), ("C", "X", 2.0, 0, 3), ("C", "Y", 2.0, 0, 3),
        ("D", "X", 1.0, 0, 5), ("E", "Y", None, 0, 6),
    ]


def test_driver_standings_by_batch(wide):
    out = marts.driver_standings_by_batch(wide)
    assert tuples(out, ["driver_name", "file_date", "total_points", "rank"], "race_year = 2021") == [
        ("A", "b1", 25.0, 1), ("A", "b2", 0.0, 7), ("B", "b1", 12.5, 2), ("B", "b2", 12.5, 2),
        ("C", "b1", 2.0, 4), ("C", "b2", 2.0, 4), ("D", "b1", 1.0, 6), ("E", "b2", None, 8),
    ]


def test_team_standings(wide):
    out = marts.team_standings(wide)
    assert tuples(out, ["constructor_name", "total_points", "wins", "rank"], "race_year = 2021") == [
        ("X", 28.0, 1, 1), ("Y", 27.0, 0, 2)
    ]


def _calculated(wide):
    scored = wide.where("position < 10")
    return scored.withColumn("calculate_points", (11 - scored.position).cast("int"))


def test_dominant_drivers_and_teams(wide):
    drivers = marts.dominant_drivers(_calculated(wide), threshold=1)
    assert [tuple(r) for r in drivers.collect()] == [("A", 2, 20, 10.0, 1), ("B", 3, 27, 9.0, 2), ("C", 2, 4, 2.0, 3)]
    teams = marts.dominant_teams(_calculated(wide), threshold=1)
    got = [tuple(r) for r in teams.collect()]
    assert [(g[0], g[1], g[2], g[4]) for g in got] == [("X", 3, 22, 1), ("Y", 4, 29, 2)]
    assert got[0][3] == pytest.approx(22 / 3) and got[1][3] == pytest.approx(7.25)


def test_exactly_threshold_is_excluded(wide):
    assert marts.dominant_drivers(_calculated(wide), threshold=2).count() == 1
