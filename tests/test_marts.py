"""Ingestion and presentation jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.plans import ingest, marts

from .conftest import assert_same_rows, oracle, to_pandas

CASES = [
    ("ingest_circuits", ingest.CURRENT_CIRCUITS_SQL),
    ("ingest_races", ingest.CURRENT_RACES_SQL),
    ("ingest_constructors", ingest.CURRENT_CONSTRUCTORS_SQL),
    ("ingest_drivers", ingest.CURRENT_DRIVERS_SQL),
    ("drivers_snapshot_refresh", ingest.SNAPSHOT_DRIVERS_SQL),
    ("ingest_results", ingest.CURRENT_RESULTS_SQL),
    ("ingest_pit_stops", ingest.CURRENT_PIT_STOPS_SQL),
    ("ingest_lap_times", ingest.CURRENT_LAP_TIMES_SQL),
    ("ingest_qualifying", ingest.CURRENT_QUALIFYING_SQL),
    ("race_results", marts.RACE_RESULTS_SQL),
    ("driver_season_summary", marts.DRIVER_SEASON_SUMMARY_SQL),
    ("driver_standings", marts.DRIVER_STANDINGS_SQL),
    ("team_standings", marts.TEAM_STANDINGS_SQL),
    ("calculated_results", marts.CALCULATED_RESULTS_SQL),
    ("season_top_ranks", marts.SEASON_TOP_RANKS_SQL),
    ("race_winners", marts.RACE_WINNERS_SQL),
    ("season_champions", marts.SEASON_CHAMPIONS_SQL),
    ("championship_progression", marts.CHAMPIONSHIP_PROGRESSION_SQL),
    ("grid_position_gains", marts.GRID_POSITION_GAINS_SQL),
    ("podium_counts", marts.PODIUM_COUNTS_SQL),
    ("driver_career_summary", marts.DRIVER_CAREER_SUMMARY_SQL),
    ("circuit_history", marts.CIRCUIT_HISTORY_SQL),
    ("season_calendar", marts.SEASON_CALENDAR_SQL),
    ("retirement_rates", marts.RETIREMENT_RATES_SQL),
    ("points_by_nationality", marts.POINTS_BY_NATIONALITY_SQL),
    ("constructor_career_summary", marts.CONSTRUCTOR_CAREER_SUMMARY_SQL),
]

ORDERED = [
    ("dominant_drivers", marts.DOMINANT_DRIVERS_SQL),
    ("dominant_teams", marts.DOMINANT_TEAMS_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    actual = to_pandas(getattr(jobs, name)(spark, sf001))
    assert_same_rows(actual, oracle(sf001, sql))


@pytest.mark.parametrize("name,sql", ORDERED, ids=[c[0] for c in ORDERED])
def test_leaderboards_sorted_by_rank(spark, sf001, name, sql):
    actual = to_pandas(getattr(jobs, name)(spark, sf001))
    expected = oracle(sf001, sql)
    assert_same_rows(actual, expected)
    assert list(actual["rank"]) == sorted(actual["rank"])
