"""Physical plans: no cartesian products or Python UDFs, only needed
columns read, and season reads of a season-partitioned table pruned."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.plans import loads
from paddock.tables import writers

REPORTS = [
    "race_results", "driver_standings", "team_standings", "driver_season_summary", "calculated_results",
    "dominant_drivers", "championship_progression", "circuit_history", "fastest_laps", "lap_time_stats",
    "position_changes", "stint_summary", "team_pit_stop_ranking", "results_delivery_audit", "orphan_results",
    "race_results_incremental", "race_results_upsert", "driver_standings_upsert", "season_summary_upsert",
    "approx_distinct_drivers", "lap_time_quantiles", "frequent_lap_drivers",
]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_no_cartesian_or_python(spark, sf0001, name):
    plan = physical(getattr(jobs, name)(spark, sf0001))
    for op in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert op not in plan, f"{name} uses {op}"


def test_wide_join_reads_only_needed_result_columns(spark, sf0001):
    plan = physical(jobs.race_results(spark, sf0001))
    scans = [line for line in plan.splitlines() if "results.parquet" in line]
    assert scans
    for line in scans:
        assert "fastest_lap_speed" not in line and "status_id" not in line


def test_season_reads_prune_partitions(spark, sf0001):
    layout = loads.Layout.create(spark, "prune")
    table = layout.presentation("race_results")
    writers.replace_table(jobs.race_results_incremental(spark, sf0001), table, ["race_year"])
    season = spark.table(table).where(writers.partition_filter(["race_year"], [(2026,), (2025,)]))
    plan = physical(season)
    assert "PartitionFilters: [" in plan and "race_year" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0]
