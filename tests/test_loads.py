"""Delivery-by-delivery loads end where the one-pass reports say: the
partition-overwrite and upsert strategies over every delivery of sf0.01,
and an upsert load restarted after a stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import asof, ingest, loads, marts
from paddock.sources.feeds import FEEDS

from .conftest import assert_same_rows, oracle, to_pandas


def processed(df, feed):
    return to_pandas(df.select(*FEEDS[feed].columns, "ingestion_date"))


@pytest.fixture(scope="module")
def incremental(spark, sf001):
    inp = jobs.Inputs(spark, sf001)
    load = loads.PartitionOverwriteLoad(loads.Layout.create(inp.spark, "test_incremental", bucket_width=32), jobs._deliveries(inp, loads.LOAD_ORDER))
    log = to_pandas(load.run())
    return load, log


@pytest.fixture(scope="module")
def upsert(spark, sf001):
    inp = jobs.Inputs(spark, sf001)
    load = loads.UpsertLoad(loads.Layout.create(inp.spark, "test_upsert", bucket_width=32), jobs._deliveries(inp, loads.LOAD_ORDER))
    log = to_pandas(load.run())
    return load, log


def test_incremental_log(incremental, sf001):
    assert_same_rows(incremental[1], oracle(sf001, loads.INCREMENTAL_LOAD_LOG_SQL))


def test_incremental_processed_tables(incremental, sf001):
    load = incremental[0]
    assert_same_rows(processed(load.table("results"), "results"), oracle(sf001, asof.RESULTS_BATCH_OVERWRITE_SQL))
    assert_same_rows(processed(load.table("lap_times"), "lap_times"), oracle(sf001, asof.LAP_TIMES_BATCH_OVERWRITE_SQL))


def test_incremental_presentation_tables(incremental, sf001):
    load = incremental[0]
    wide = load.table("race_results", presentation=True)
    assert_same_rows(to_pandas(wide.select(*jobs.WIDE_WITH_BATCH)), oracle(sf001, asof.RACE_RESULTS_INCREMENTAL_SQL))
    ds = load.table("driver_standings", presentation=True).select(*marts.DRIVER_STANDINGS_GROUP, "total_points", "wins", "rank")
    assert_same_rows(to_pandas(ds), oracle(sf001, asof.DRIVER_STANDINGS_INCREMENTAL_SQL))
    ts = load.table("team_standings", presentation=True).select(*marts.TEAM_STANDINGS_GROUP, "total_points", "wins", "rank")
    assert_same_rows(to_pandas(ts), oracle(sf001, asof.TEAM_STANDINGS_INCREMENTAL_SQL))


def test_incremental_replay_changes_nothing(incremental, sf001):
    load = incremental[0]
    before = processed(load.table("results"), "results")
    last = load.deliveries.dates()[-1]
    load.load_delivery(last, loads.LOAD_ORDER, True)
    assert_same_rows(processed(load.table("results"), "results"), before)


def test_upsert_log(upsert, sf001):
    assert_same_rows(upsert[1], oracle(sf001, loads.UPSERT_LOAD_LOG_SQL))


def test_upsert_processed_tables(upsert, sf001):
    load = upsert[0]
    assert_same_rows(processed(load.table("results"), "results"), oracle(sf001, asof.RESULTS_BATCH_UPSERT_SQL))
    assert_same_rows(processed(load.table("pit_stops"), "pit_stops"), oracle(sf001, asof.PIT_STOPS_BATCH_UPSERT_SQL))
    assert_same_rows(processed(load.table("qualifying"), "qualifying"), oracle(sf001, asof.QUALIFYING_BATCH_UPSERT_SQL))


def test_upsert_presentation_tables(upsert, spark, sf001):
    load = upsert[0]
    wide = load.table("race_results", presentation=True)
    assert_same_rows(to_pandas(wide.select(*jobs.WIDE_WITH_BATCH)), oracle(sf001, asof.RACE_RESULTS_UPSERT_SQL))
    cols = {
        "driver_standings": [*marts.DRIVER_STANDINGS_GROUP, "total_points", "wins", "rank"],
        "team_standings": [*marts.TEAM_STANDINGS_GROUP, "total_points", "wins", "rank"],
        "season_summary": ["driver_name", "race_year", "total_races", "total_points", "rank"],
    }
    expected = {
        "driver_standings": jobs.driver_standings_upsert(spark, sf001),
        "team_standings": jobs.team_standings_upsert(spark, sf001),
        "season_summary": jobs.season_summary_upsert(spark, sf001),
    }
    for name, c in cols.items():
        assert_same_rows(to_pandas(load.table(name, presentation=True).select(*c)), to_pandas(expected[name].select(*c)))


def test_resume_after_stop(spark, sf001):
    assert_same_rows(to_pandas(jobs.resume_after_stop(spark, sf001)), oracle(sf001, asof.RESULTS_BATCH_UPSERT_SQL))


@pytest.mark.parametrize("strategy", ["overwrite", "upsert"])
def test_backfill_then_last_delivery(spark, sf001, strategy):
    inp = jobs.Inputs(spark, sf001)
    deliveries = jobs._deliveries(inp, loads.LOAD_ORDER)
    dates = deliveries.dates()
    cls = loads.PartitionOverwriteLoad if strategy == "overwrite" else loads.UpsertLoad
    load = cls(loads.Layout.create(inp.spark, f"test_backfill_{strategy}", bucket_width=32), deliveries)
    loads.backfill(load, dates[-2])
    load.run()
    wide = to_pandas(load.table("race_results", presentation=True).select(*jobs.WIDE_WITH_BATCH))
    if strategy == "overwrite":
        assert_same_rows(processed(load.table("results"), "results"), oracle(sf001, asof.RESULTS_BATCH_OVERWRITE_SQL))
        assert_same_rows(wide, oracle(sf001, asof.RACE_RESULTS_INCREMENTAL_SQL))
        ds = load.table("driver_standings", presentation=True).select(*marts.DRIVER_STANDINGS_GROUP, "total_points", "wins", "rank")
        assert_same_rows(to_pandas(ds), oracle(sf001, asof.DRIVER_STANDINGS_INCREMENTAL_SQL))
    else:
        assert_same_rows(processed(load.table("results"), "results"), oracle(sf001, asof.RESULTS_BATCH_UPSERT_SQL))
        assert_same_rows(wide, oracle(sf001, asof.RACE_RESULTS_UPSERT_SQL))
        ds = load.table("driver_standings", presentation=True).select(*marts.DRIVER_STANDINGS_GROUP, "total_points", "wins", "rank")
        assert_same_rows(to_pandas(ds), to_pandas(jobs.driver_standings_upsert(spark, sf001)))


def test_full_load_counts(spark, sf001):
    sql = {
        "ingest_circuits": ingest.CURRENT_CIRCUITS_SQL,
        "ingest_races": ingest.CURRENT_RACES_SQL,
        "ingest_constructors": ingest.CURRENT_CONSTRUCTORS_SQL,
        "ingest_drivers": ingest.CURRENT_DRIVERS_SQL,
        "ingest_results": ingest.CURRENT_RESULTS_SQL,
        "ingest_pit_stops": ingest.CURRENT_PIT_STOPS_SQL,
        "ingest_lap_times": ingest.CURRENT_LAP_TIMES_SQL,
        "ingest_qualifying": ingest.CURRENT_QUALIFYING_SQL,
        "race_results": marts.RACE_RESULTS_SQL,
        "driver_season_summary": marts.DRIVER_SEASON_SUMMARY_SQL,
        "driver_standings": marts.DRIVER_STANDINGS_SQL,
        "team_standings": marts.TEAM_STANDINGS_SQL,
        "calculated_results": marts.CALCULATED_RESULTS_SQL,
    }
    got = {r["table_name"]: r["row_count"] for r in jobs.full_load_run(spark, sf001).collect()}
    assert got == {name: len(oracle(sf001, q)) for name, q in sql.items()}


def test_buckets_widen_as_ids_rise(spark):
    ids = spark.range(0, 2_000_000, 64).withColumn("bucket", loads.id_bucket("id", 256))
    found = ids.groupBy("bucket").agg(F.min("id").alias("first"), F.max("id").alias("last")).orderBy("first").collect()
    assert len(found) < 200 and [r["bucket"] for r in found[:32]] == list(range(32))
    assert all(a["last"] < b["first"] for a, b in zip(found, found[1:]))
    assert all(r["last"] - r["first"] <= r["first"] / 16 for r in found[32:])


def test_results_of_many_races_lie_in_few_partitions(spark):
    layout, races = loads.Layout.create(spark, "test_buckets"), spark.range(0, 200_000, 64).toDF("race_id")
    assert races.select(layout.race_bucket("results")).distinct().count() == 105
    assert races.select(layout.race_bucket("lap_times")).distinct().count() == 782
