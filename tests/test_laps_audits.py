"""Lap, pit stop, qualifying and audit jobs agree with their reference SQL."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.plans import audits, laps

from .conftest import assert_same_rows, oracle, to_pandas

CASES = [
    ("fastest_laps", laps.FASTEST_LAPS_SQL),
    ("lap_time_stats", laps.LAP_TIME_STATS_SQL),
    ("laps_led", laps.LAPS_LED_SQL),
    ("position_changes", laps.POSITION_CHANGES_SQL),
    ("pit_stop_summary", laps.PIT_STOP_SUMMARY_SQL),
    ("team_pit_stop_ranking", laps.TEAM_PIT_STOP_RANKING_SQL),
    ("stint_summary", laps.STINT_SUMMARY_SQL),
    ("slow_pit_stops", laps.SLOW_PIT_STOPS_SQL),
    ("best_qualifying_times", laps.BEST_QUALIFYING_TIMES_SQL),
    ("qualifying_vs_race", laps.QUALIFYING_VS_RACE_SQL),
    ("results_lap_reconciliation", laps.RESULTS_LAP_RECONCILIATION_SQL),
    ("late_delivery_report", laps.LATE_DELIVERY_REPORT_SQL),
    ("latest_race_loaded", laps.LATEST_RACE_LOADED_SQL),
    ("feed_quarantine", audits.FEED_QUARANTINE_SQL),
    ("results_delivery_audit", audits.RESULTS_DELIVERY_AUDIT_SQL),
    ("orphan_results", audits.ORPHAN_RESULTS_SQL),
    ("malformed_race_times", audits.MALFORMED_RACE_TIMES_SQL),
    ("touched_seasons", audits.TOUCHED_SEASONS_LATEST_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    actual = to_pandas(getattr(jobs, name)(spark, sf001))
    assert_same_rows(actual, oracle(sf001, sql))


@pytest.mark.parametrize("file_date", ["2026-03-01", "2026-04-05", "2026-05-17", "2026-06-21", "2026-01-01"])
def test_touched_seasons(spark, sf001, file_date):
    actual = to_pandas(jobs.touched_seasons(spark, sf001, file_date))
    assert_same_rows(actual, oracle(sf001, audits.touched_seasons_sql(file_date)))
