"""Jobs that keep their result as a catalog table and return that table.

Each run writes new files to the shared checkpoint folder and then points the
table at them. A run that fails leaves the table as it was, and whoever still
reads the earlier result is not disturbed. Earlier files stay until you remove
them. ``load_time`` is stamped on rows that carry an ingestion date.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession

from . import jobs
from .plans import audits, ingest, loads, marts
from .session import checkpoint_root, run_folder
from .tables import writers

PROCESSED, PRESENTATION, AUDITS = "processed", "presentation", "audits"


def published(df: DataFrame, database: str, name: str, partitions: dict[str, Column] | None = None) -> DataFrame:
    """Replace ``database.name`` with the rows of ``df`` and return them from
    there. ``partitions`` adds columns that divide the table's files."""
    spark, partitions = df.sparkSession, partitions or {}
    path = run_folder(spark, name)
    rows = df.withColumns(partitions) if partitions else df
    (rows.hint("rebalance", *partitions) if partitions else rows).write.partitionBy(*partitions).parquet(path)
    table = f"{writers.ensure_database(spark, database, f'{checkpoint_root(spark)}/{database}')}.{name}"
    if not partitions and writers.table_exists(spark, table) and spark.table(table).schema == df.schema:
        spark.sql(f"ALTER TABLE {table} SET LOCATION {writers.sql_literal(path)}")
        spark.catalog.refreshTable(table)
    else:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        writers.table_from_location(spark, table, path, partition_cols=list(partitions))
    return spark.table(table).select(*df.columns)


def _ingested(spark: SparkSession, data_dir: str, feed: str, load_time: dt.datetime | None) -> DataFrame:
    """Facts are divided by ranges of races, so that races can be replaced."""
    by_race = {"race_bucket": loads.id_bucket("race_id", loads.DEFAULT_BUCKET_WIDTH)} if feed in loads.FACT_FEEDS else None
    return published(jobs.Inputs(spark, data_dir, load_time).current(feed), PROCESSED, feed, by_race)


def ingest_circuits(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Write the processed circuits."""
    return _ingested(spark, data_dir, "circuits", load_time)


def ingest_races(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Write the latest version of each race."""
    return _ingested(spark, data_dir, "races", load_time)


def ingest_constructors(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Write the processed teams."""
    return _ingested(spark, data_dir, "constructors", load_time)


def ingest_drivers(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Write the latest version of each driver."""
    return _ingested(spark, data_dir, "drivers", load_time)


def ingest_results(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Write the current results, one per race and driver."""
    return _ingested(spark, data_dir, "results", load_time)


def ingest_pit_stops(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Write the current pit stops."""
    return _ingested(spark, data_dir, "pit_stops", load_time)


def ingest_lap_times(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Write the current laps."""
    return _ingested(spark, data_dir, "lap_times", load_time)


def ingest_qualifying(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Write the current qualifying rows."""
    return _ingested(spark, data_dir, "qualifying", load_time)


def drivers_snapshot_refresh(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Replace the drivers with those of the latest delivery alone."""
    inputs = jobs.Inputs(spark, data_dir, load_time)
    return published(ingest.drivers_snapshot(inputs.raw("drivers"), inputs.load_time), PROCESSED, "drivers_snapshot")


def race_results(spark: SparkSession, data_dir: str, load_time: dt.datetime | None = None) -> DataFrame:
    """Write the wide race results."""
    return published(jobs.Inputs(spark, data_dir, load_time).race_results, PRESENTATION, "race_results")


def driver_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each driver's races, points and rank by season."""
    return published(marts.driver_season_summary(jobs.Inputs(spark, data_dir).wide), PRESENTATION, "driver_season_summary")


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the driver standings."""
    return published(jobs.driver_standings(spark, data_dir), PRESENTATION, "driver_standings")


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the team standings."""
    return published(jobs.team_standings(spark, data_dir), PRESENTATION, "team_standings")


def calculated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the scored finishes that the leaderboards read."""
    return published(jobs.calculated_results(spark, data_dir), PRESENTATION, "calculated_results")


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that ingestion rejects for missing keys, and count them by feed and delivery."""
    inputs = jobs.Inputs(spark, data_dir)
    rejected = audits.rejected_rows({name: inputs.raw(name) for name in audits.QUARANTINE_FEEDS})
    return audits.rejected_counts(published(rejected, AUDITS, "rejected_rows"))


def results_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the audit of each results delivery."""
    return published(jobs.results_delivery_audit(spark, data_dir), AUDITS, "results_delivery_audit")


def orphan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the results that refer to unknown races, drivers or teams."""
    return published(jobs.orphan_results(spark, data_dir), AUDITS, "orphan_results")


def driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of each driver with its period."""
    return published(jobs.driver_history(spark, data_dir), PROCESSED, "driver_history")


def race_results_incremental(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Write the wide results as they stand after loads that replace races."""
    return published(jobs.race_results_incremental(spark, data_dir, until), PRESENTATION, "race_results_incremental")


def race_results_upsert(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Write the wide results as they stand after merging loads."""
    return published(jobs.race_results_upsert(spark, data_dir, until), PRESENTATION, "race_results_upsert")


def driver_standings_incremental(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Write the driver standings as they stand after loads that replace races."""
    return published(jobs.driver_standings_incremental(spark, data_dir, until), PRESENTATION, "driver_standings_incremental")


def team_standings_incremental(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Write the team standings as they stand after loads that replace races."""
    return published(jobs.team_standings_incremental(spark, data_dir, until), PRESENTATION, "team_standings_incremental")


def driver_standings_upsert(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Write the driver standings as they stand after merging loads."""
    return published(jobs.driver_standings_upsert(spark, data_dir, until), PRESENTATION, "driver_standings_upsert")


def team_standings_upsert(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Write the team standings as they stand after merging loads."""
    return published(jobs.team_standings_upsert(spark, data_dir, until), PRESENTATION, "team_standings_upsert")


def season_summary_upsert(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Write the season summary as it stands after merging loads."""
    return published(jobs.season_summary_upsert(spark, data_dir, until), PRESENTATION, "season_summary_upsert")
