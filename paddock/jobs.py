"""Jobs: one function per report or load, taking a session and the folder
that holds the delivered feed tables (``<data_dir>/<feed>.parquet``).

Each job builds its processed inputs from the whole delivered feeds, runs
the pipeline declaratively and returns a lazy DataFrame; nothing is
collected. Load jobs write their tables under the session's checkpoint
folder and return the table they end with.
"""

from __future__ import annotations

import contextlib
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import session as session_mod
from .functions.columns import load_stamp
from .operators.relational import count_rows, duplicate_keys
from .plans import asof, audits, catalog, effects, history, ingest, laps, loads, marts, models, network
from .sources.feeds import FEEDS
from .tables import writers
from .sources.readers import read_delivered


class Inputs:
    """Processed inputs of a job, derived from the delivered feeds."""

    def __init__(self, spark: SparkSession, data_dir: str, load_time=None):
        self.spark = session_mod.prepare(spark)
        self.data_dir = data_dir
        self.load_time = load_time

    def raw(self, feed: str) -> DataFrame:
        return read_delivered(self.spark, self.data_dir, feed)

    def current(self, feed: str) -> DataFrame:
        return ingest.CONFORM[feed](self.raw(feed), self.load_time)

    @cached_property
    def wide(self) -> DataFrame:
        return marts.wide_results(
            self.current("results"), self.current("races"), self.current("circuits"),
            self.current("drivers"), self.current("constructors"),
        )

    @cached_property
    def race_results(self) -> DataFrame:
        return marts.race_results(
            self.current("results"), self.current("races"), self.current("circuits"),
            self.current("drivers"), self.current("constructors"), self.load_time,
        )

    @cached_property
    def calculated(self) -> DataFrame:
        return marts.calculated_results(
            self.current("results"), self.current("drivers"), self.current("constructors"), self.current("races")
        )


# Ingestion -----------------------------------------------------------------


def ingest_circuits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed circuits: project names, url dropped, one load time."""
    return Inputs(spark, data_dir).current("circuits")


def ingest_races(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed races: latest version of each race, with a start timestamp that is null for malformed times."""
    return Inputs(spark, data_dir).current("races")


def ingest_constructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed teams: project names, url dropped; namesakes stay separate."""
    return Inputs(spark, data_dir).current("constructors")


def ingest_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed drivers: latest version of each driver, name flattened exactly as delivered."""
    return Inputs(spark, data_dir).current("drivers")


def ingest_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current results: latest version per result, one result per race and driver."""
    return Inputs(spark, data_dir).current("results")


def ingest_pit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pit stops: one row per race, driver and stop, latest delivery winning."""
    return Inputs(spark, data_dir).current("pit_stops")


def ingest_lap_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current laps: one row per race, driver and lap, latest delivery winning."""
    return Inputs(spark, data_dir).current("lap_times")


def ingest_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current qualifying: one row per qualify id, latest delivery winning."""
    return Inputs(spark, data_dir).current("qualifying")


def drivers_snapshot_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers of the latest drivers delivery alone (the snapshot strategy)."""
    inp = Inputs(spark, data_dir)
    return ingest.drivers_snapshot(inp.raw("drivers"), inp.load_time)


# Presentation --------------------------------------------------------------


def race_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide race results: each current result with its race, circuit, driver and team."""
    return Inputs(spark, data_dir).race_results


def driver_season_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver name and season: distinct races, points, rank by points."""
    return marts.driver_season_summary(Inputs(spark, data_dir).wide)


def driver_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Driver standings per name, season, nationality and team, ranked by points then wins."""
    return marts.driver_standings(Inputs(spark, data_dir).wide)


def team_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team standings per team name and season, ranked by points then wins."""
    return marts.team_standings(Inputs(spark, data_dir).wide)


def calculated_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-nine finishes with the score 11 - position, the leaderboards' input."""
    return Inputs(spark, data_dir).calculated


def dominant_drivers(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    """All-time driver leaderboard by mean score, above ``threshold`` finishes, sorted by rank."""
    return marts.dominant_drivers(Inputs(spark, data_dir).calculated, threshold)


def dominant_teams(spark: SparkSession, data_dir: str, threshold: int = 50) -> DataFrame:
    """All-time team leaderboard by mean score, above ``threshold`` finishes, sorted by rank."""
    return marts.dominant_teams(Inputs(spark, data_dir).calculated, threshold)


def season_top_ranks(spark: SparkSession, data_dir: str, bound: int = 5) -> DataFrame:
    """Season summary rows ranked better than ``bound``, ties kept."""
    return marts.season_top_ranks(marts.driver_season_summary(Inputs(spark, data_dir).wide), bound)


def race_winners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every winning wide row: race, season, circuit, driver, team, points."""
    return marts.race_winners(Inputs(spark, data_dir).wide)


def season_champions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers and teams ranked first in each season's standings."""
    wide = Inputs(spark, data_dir).wide
    return marts.season_champions(marts.driver_standings(wide), marts.team_standings(wide))


def championship_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's running season points, race by race."""
    return marts.championship_progression(Inputs(spark, data_dir).wide)


def grid_position_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per driver and season, places gained from grid to finish."""
    return marts.grid_position_gains(Inputs(spark, data_dir).wide)


def podium_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time firsts, seconds and thirds per driver."""
    return marts.podium_counts(Inputs(spark, data_dir).wide)


def driver_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per driver: seasons, starts, wins and points."""
    return marts.driver_career_summary(Inputs(spark, data_dir).wide)


def circuit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per circuit: races held, first and last season, most frequent winner."""
    inp = Inputs(spark, data_dir)
    return marts.circuit_history(inp.current("races"), inp.current("circuits"), inp.wide)


def season_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: races, circuits, first and last race date."""
    return marts.season_calendar(Inputs(spark, data_dir).current("races"))


def retirement_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per team and season, the share of unclassified entries."""
    return marts.retirement_rates(Inputs(spark, data_dir).wide)


def points_by_nationality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season and nationality: points, drivers and scorers."""
    return marts.points_by_nationality(Inputs(spark, data_dir).wide)


# Laps, pit stops and qualifying ---------------------------------------------


def fastest_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fastest timed lap of every race and who set it."""
    return laps.fastest_laps(Inputs(spark, data_dir).current("lap_times"))


def lap_time_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and driver: lap counts, best, mean, median and spread of lap times."""
    return laps.lap_time_stats(Inputs(spark, data_dir).current("lap_times"))


def laps_led(spark: SparkSession, data_dir: str) -> DataFrame:
    """Laps led per race and driver."""
    return laps.laps_led(Inputs(spark, data_dir).current("lap_times"))


def race_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race time so far and gap to the leader for every car and lap."""
    return laps.race_gaps(Inputs(spark, data_dir).current("lap_times"))


def driver_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each driver with the period in which it held."""
    return history.driver_history(Inputs(spark, data_dir).raw("drivers"))


def driver_and_car_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positions to expect of each driver in an average car, and of each car with an average driver."""
    inp = Inputs(spark, data_dir)
    return effects.driver_and_car_effects(inp.current("results"), inp.current("races"))


def position_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and driver, places gained and lost from lap to lap."""
    return laps.position_changes(Inputs(spark, data_dir).current("lap_times"))


def pit_stop_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per race and driver: stops, total and quickest stop time."""
    return laps.pit_stop_summary(Inputs(spark, data_dir).current("pit_stops"))


def team_pit_stop_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Teams ranked within each season by median stop time."""
    inp = Inputs(spark, data_dir)
    return laps.team_pit_stop_ranking(inp.current("pit_stops"), inp.current("results"), inp.current("races"))


def stint_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each driver's race split into stints at the pit laps, with lap statistics."""
    inp = Inputs(spark, data_dir)
    return laps.stint_summary(inp.current("lap_times"), inp.current("pit_stops"))


def slow_pit_stops(spark: SparkSession, data_dir: str, factor: float = 3.0) -> DataFrame:
    """Stops slower than ``factor`` times the race's median stop."""
    return laps.slow_pit_stops(Inputs(spark, data_dir).current("pit_stops"), factor)


def best_qualifying_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best session time of each qualifying entry."""
    return laps.best_qualifying_times(Inputs(spark, data_dir).current("qualifying"))


def qualifying_vs_race(spark: SparkSession, data_dir: str) -> DataFrame:
    """Qualifying position, grid and finish for every driver in every race."""
    inp = Inputs(spark, data_dir)
    return laps.qualifying_vs_race(inp.current("qualifying"), inp.current("results"))


def results_lap_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current results whose claimed laps differ from the delivered lap rows."""
    inp = Inputs(spark, data_dir)
    return laps.results_lap_reconciliation(inp.current("results"), inp.current("lap_times"))


def late_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races whose lap data arrived after their results, with the delay in days."""
    inp = Inputs(spark, data_dir)
    return laps.late_delivery_report(inp.raw("results"), inp.raw("lap_times"))


def latest_race_loaded(spark: SparkSession, data_dir: str) -> DataFrame:
    """The highest race id in the processed qualifying table."""
    return laps.latest_race_loaded(Inputs(spark, data_dir).current("qualifying"))


# Audits -----------------------------------------------------------------------


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows rejected for missing keys, counted per feed and delivery."""
    inp = Inputs(spark, data_dir)
    return audits.feed_quarantine({name: inp.raw(name) for name in audits.QUARANTINE_FEEDS})


def results_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per results delivery: size, repeats, missing keys, repeated pairs and unknown references."""
    inp = Inputs(spark, data_dir)
    return audits.results_delivery_audit(inp.raw("results"), inp.raw("races"), inp.raw("drivers"), inp.raw("constructors"))


def orphan_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current results referring to a missing or unknown race, driver or team, with the reason."""
    inp = Inputs(spark, data_dir)
    return audits.orphan_results(inp.current("results"), inp.raw("races"), inp.raw("drivers"), inp.raw("constructors"))


def malformed_race_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Races whose date or start time cannot be read."""
    return audits.malformed_race_times(Inputs(spark, data_dir).current("races"))


def touched_seasons(spark: SparkSession, data_dir: str, file_date: str | None = None) -> DataFrame:
    """Seasons touched by one results delivery (the latest when not given)."""
    inp = Inputs(spark, data_dir)
    raw_results = inp.raw("results")
    if file_date is None:
        file_date = raw_results.select(F.max("file_date")).scalar()
    return audits.touched_seasons(raw_results, inp.raw("races"), file_date)


# Loads -------------------------------------------------------------------------

DIMENSIONS = ("circuits", "races", "constructors", "drivers")


def _deliveries(inp: Inputs, feeds) -> loads.Deliveries:
    """The delivered feeds of a job, grouped into dated deliveries."""
    return loads.Deliveries({name: inp.raw(name) for name in feeds})


def _processed(df: DataFrame, feed: str) -> DataFrame:
    """A processed fact table's columns without its partition column."""
    return df.select(*FEEDS[feed].columns, "ingestion_date")


def _overwrite_load(spark, data_dir, feeds, until=None, presentation=False, label="overwrite"):
    """Run the partition-overwrite load over the given feeds; returns the load and its log."""
    inp = Inputs(spark, data_dir)
    load = loads.PartitionOverwriteLoad(loads.Layout.create(inp.spark, label), _deliveries(inp, feeds), inp.load_time)
    log = load.run(until, feeds, presentation)
    return load, log


def _upsert_load(spark, data_dir, feeds, until=None, presentation=False, label="upsert"):
    """Run the upsert load over the given feeds; returns the load and its log."""
    inp = Inputs(spark, data_dir)
    load = loads.UpsertLoad(loads.Layout.create(inp.spark, label), _deliveries(inp, feeds), inp.load_time)
    log = load.run(until, feeds, presentation)
    return load, log


def results_batch_overwrite(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Processed results after loading deliveries up to ``until`` (all when
    None), each replacing the races it carries."""
    load, _ = _overwrite_load(spark, data_dir, ["results"], until)
    return _processed(load.table("results"), "results")


def results_batch_drop_append(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """The same table built the other way: per delivery, drop the stored
    rows of its races, then append the delivery."""
    inp = Inputs(spark, data_dir)
    layout = loads.Layout.create(inp.spark, "drop_append")
    deliveries = _deliveries(inp, ["results"])
    table = layout.processed("results")
    for file_date in deliveries.dates(["results"], until):
        batch = deliveries.batch("results", file_date).where(F.col("race_id").isNotNull())
        rows = batch.select(*FEEDS["results"].columns, load_stamp(inp.load_time).alias("ingestion_date"))
        rows = rows.withColumn("race_bucket", layout.race_bucket("results"))
        writers.drop_groups_append(rows, table, ["race_id"], ["race_bucket"])
    return _processed(inp.spark.table(table), "results")


def results_batch_upsert(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Processed results after merging deliveries up to ``until`` on result and race."""
    load, _ = _upsert_load(spark, data_dir, ["results"], until)
    return _processed(load.table("results"), "results")


def lap_times_batch_overwrite(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Processed laps after loading deliveries up to ``until``, each replacing its races."""
    load, _ = _overwrite_load(spark, data_dir, ["lap_times"], until)
    return _processed(load.table("lap_times"), "lap_times")


def pit_stops_batch_upsert(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Processed pit stops after merging deliveries up to ``until`` on race, driver and stop."""
    load, _ = _upsert_load(spark, data_dir, ["pit_stops"], until)
    return _processed(load.table("pit_stops"), "pit_stops")


def qualifying_batch_upsert(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Processed qualifying after merging deliveries up to ``until`` on qualify id and race."""
    load, _ = _upsert_load(spark, data_dir, ["qualifying"], until)
    return _processed(load.table("qualifying"), "qualifying")


WIDE_WITH_BATCH = marts.WIDE_COLUMNS + ["file_date"]


def _wide_sources(inp: Inputs) -> tuple:
    """The delivered feeds and fixed dimensions the wide results are built from."""
    return inp.raw("results"), inp.raw("races"), inp.raw("drivers"), inp.current("circuits"), inp.current("constructors")


def race_results_incremental(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Wide results after partition-overwrite loads up to ``until``."""
    inp = Inputs(spark, data_dir)
    return asof.race_results_incremental(*_wide_sources(inp), until, inp.load_time)


def driver_standings_incremental(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Driver standings over the wide results after partition-overwrite loads up to ``until``."""
    return marts.driver_standings(race_results_incremental(spark, data_dir, until))


def team_standings_incremental(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Team standings over the wide results after partition-overwrite loads up to ``until``."""
    return marts.team_standings(race_results_incremental(spark, data_dir, until))


def driver_standings_by_batch(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Driver standings grouped also by delivery, ranked across the season."""
    return marts.driver_standings_by_batch(race_results_incremental(spark, data_dir, until))


def race_results_upsert(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Wide results after upsert loads up to ``until``."""
    inp = Inputs(spark, data_dir)
    return asof.race_results_upsert(*_wide_sources(inp), until, inp.load_time)


def _produced(inp: Inputs, until: str | None) -> DataFrame:
    """The wide rows each delivery's upsert produces."""
    return asof.produced_wide_rows(*_wide_sources(inp), until, inp.load_time)


def driver_standings_upsert(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Driver standings merged after each delivery up to ``until``, never deleted."""
    inp = Inputs(spark, data_dir)
    return asof.driver_standings_upsert(_produced(inp, until), asof.refreshed_seasons(inp.raw("results"), inp.raw("races"), until))


def team_standings_upsert(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Team standings merged after each delivery up to ``until``, never deleted."""
    inp = Inputs(spark, data_dir)
    return asof.team_standings_upsert(_produced(inp, until), asof.refreshed_seasons(inp.raw("results"), inp.raw("races"), until))


def season_summary_upsert(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Season summary merged after each delivery up to ``until`` on season and driver name."""
    return asof.season_summary_upsert(_produced(Inputs(spark, data_dir), until))


def full_load_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full strategy: ingest all feeds and rebuild every table; row counts."""
    inp = Inputs(spark, data_dir)
    layout = loads.Layout.create(inp.spark, "full")
    return loads.full_load(layout, {name: inp.raw(name) for name in loads.LOAD_ORDER}, inp.load_time)


def incremental_load_run(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Partition-overwrite strategy over every delivery; the load log."""
    _, log = _overwrite_load(spark, data_dir, loads.LOAD_ORDER, until, presentation=True, label="incremental")
    return log


def upsert_load_run(spark: SparkSession, data_dir: str, until: str | None = None) -> DataFrame:
    """Upsert strategy over every delivery; the log of results merges."""
    _, log = _upsert_load(spark, data_dir, loads.LOAD_ORDER, until, presentation=True, label="upsert")
    return log


def loaded_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries still present in the processed results, with row counts."""
    inp = Inputs(spark, data_dir)
    return count_rows(asof.replaced_by_race(inp.raw("results"), None, inp.load_time), ["file_date"])


def duplicate_result_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Race and driver pairs stored more than once in the upserted results."""
    inp = Inputs(spark, data_dir)
    stored = asof.upserted(inp.raw("results"), "results", ["result_id", "race_id"], None, inp.load_time)
    return duplicate_keys(stored, ["race_id", "driver_id"])


def delete_wide_rows(
    spark: SparkSession,
    data_dir: str,
    mode: str = "season",
    year: int | None = None,
    file_date: str | None = None,
    driver_name: str | None = None,
) -> DataFrame:
    """Delete wide rows of one season (default: the latest), or of one driver
    within one delivery; partitions left empty are dropped."""
    inp = Inputs(spark, data_dir)
    layout = loads.Layout.create(inp.spark, "delete")
    table = layout.presentation("race_results")
    writers.replace_table(race_results_incremental(spark, data_dir), table, ["race_year"])
    wide = inp.spark.table(table)
    if mode == "season":
        if year is None:
            year = wide.select(F.max("race_year")).scalar()
        predicate = F.col("race_year") == F.lit(year)
    else:
        predicate = (F.col("file_date") == F.lit(file_date)) & (F.col("driver_name") == F.lit(driver_name))
    writers.delete_where(inp.spark, table, predicate, ["race_year"])
    return inp.spark.table(table).select(*WIDE_WITH_BATCH)


def resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """An upsert load stopped inside a delivery and started again by a new
    process ends where an uninterrupted run ends. The stop leaves nothing of
    its delivery; the restart skips logged deliveries and loads the rest.
    Returns the processed results."""
    inp = Inputs(spark, data_dir)
    feeds = ["results"]
    name, root = session_mod.run_name("resume"), session_mod.run_folder(inp.spark, "resume")
    deliveries = _deliveries(inp, feeds)
    dates = deliveries.dates(feeds)
    first = loads.UpsertLoad(loads.Layout.open(inp.spark, root, name), deliveries, inp.load_time)
    half = len(dates) // 2
    if half:
        first.run(until=dates[half - 1], feeds=feeds, presentation=False)
    with contextlib.suppress(InterruptedError), first.changing(dates[half]):
        first.merge_fact("results", dates[half])
        raise InterruptedError
    restarted = loads.UpsertLoad(loads.Layout.open(inp.spark, root, name), deliveries, inp.load_time)
    restarted.run(feeds=feeds, presentation=False)
    return _processed(restarted.table("results"), "results")


def withdraw_delivery(spark: SparkSession, data_dir: str, file_date: str | None = None) -> DataFrame:
    """The processed results after an upsert load from which one results
    delivery (default: the second) was taken back out."""
    load = _results_load(Inputs(spark, data_dir), loads.UpsertLoad)
    dates = load.deliveries.dates(["results"])
    file_date = file_date or dates[min(1, len(dates) - 1)]
    load.withdraw(file_date)
    return _processed(load.table("results"), "results")


def _results_load(inp: Inputs, kind: type, until: str | None = None):
    """A load of results and the tables they refer to, up to one results
    delivery (default: the last). All but that one are loaded in one pass."""
    feeds = (*DIMENSIONS, "results")
    load = kind(loads.Layout.create(inp.spark, "results_load"), _deliveries(inp, feeds), inp.load_time)
    dates = load.deliveries.dates(until=until or load.deliveries.dates(["results"])[-1])
    if len(dates) > 1:
        loads.backfill(load, dates[-2])
    load.run(until=dates[-1], feeds=feeds)
    return load


def refresh_changed_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide results of an upsert load after late and corrected races and
    drivers were carried into them."""
    load = _results_load(Inputs(spark, data_dir), loads.UpsertLoad)
    load.refresh_dimensions()
    return load.table("race_results", presentation=True).select(*WIDE_WITH_BATCH)


def leaderboards_after_load(spark: SparkSession, data_dir: str, until: str | None = None, threshold: int = 50) -> DataFrame:
    """The all-time leaderboards of drivers and teams over the stored tables
    after one results delivery (default: the last)."""
    load = _results_load(Inputs(spark, data_dir), loads.LeaderboardLoad, until)
    scored = load.table("calculated_results", presentation=True)
    boards = [
        marts.dominance(scored, name, threshold).select(F.lit(kind).alias("kind"), F.col(name).alias("name"), "total_races", "total_points", "avg_points", "rank")
        for kind, name in (("driver", "driver_name"), ("team", "constructor_name"))
    ]
    return boards[0].unionByName(boards[1])


def load_dated_raw_folders(spark: SparkSession, root: str, location: str, name: str, load_time=None) -> DataFrame:
    """Load raw files from ``root/<file_date>/`` into the tables of the load
    ``name`` at ``location``, and return the log of what each feed brought."""
    layout = loads.Layout.open(session_mod.prepare(spark), location, name)
    return loads.FolderLoad(layout, loads.DatedFolders(spark, root), load_time).run()


def clean_replaced_files(spark: SparkSession, data_dir: str, keep: int = 3) -> DataFrame:
    """Load all results deliveries, delete the files that only earlier
    versions of the table use, and read the versions kept."""
    load, _ = _upsert_load(spark, data_dir, ["results"], label="clean_up")
    load.store.clean_up(keep)
    kept = None
    for version in load.store.latest(keep):
        sums = version.read(loads.processed("results")).agg(F.count(F.lit(1)).alias("row_count"), F.sum("points").alias("total_points"))
        sums = sums.select(F.lit(version.label).alias("file_date"), "row_count", "total_points")
        kept = sums if kept is None else kept.unionByName(sums)
    return kept


def load_backfill_then_continue(spark: SparkSession, data_dir: str, strategy: str = "overwrite", until: str | None = None) -> DataFrame:
    """Fill a load's tables with their state after one delivery (default: the
    middle one), load the later deliveries one by one, and return the wide results."""
    inp = Inputs(spark, data_dir)
    deliveries = _deliveries(inp, loads.LOAD_ORDER)
    dates = deliveries.dates()
    kind = {"overwrite": loads.PartitionOverwriteLoad, "upsert": loads.UpsertLoad}[strategy]
    load = kind(loads.Layout.create(inp.spark, "backfill"), deliveries, inp.load_time)
    loads.backfill(load, until or dates[(len(dates) - 1) // 2])
    load.run()
    return load.table("race_results", presentation=True).select(*WIDE_WITH_BATCH)


# Tables and views -------------------------------------------------------------


def managed_and_external_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """The season summary saved as a managed and an external table, both
    dropped; the rows read back from the external files."""
    inp = Inputs(spark, data_dir)
    layout = loads.Layout.create(inp.spark, "tables")
    summary = marts.driver_season_summary(inp.wide)
    return catalog.managed_and_external(summary, layout.presentation_db, f"{layout.root}/external_summary")


def driver_summary_lookup(spark: SparkSession, data_dir: str, name: str | None = None) -> DataFrame:
    """One driver's season summary rows through session, application-wide
    and stored views (the three must agree). Without a name, the driver with
    the smallest id that has one is looked up."""
    inp = Inputs(spark, data_dir)
    layout = loads.Layout.create(inp.spark, "views")
    table = layout.presentation("driver_season_summary")
    writers.replace_table(marts.driver_season_summary(inp.wide), table)
    if name is None:
        name = (
            inp.current("drivers").where(F.col("driver_name").isNotNull())
            .orderBy("driver_id").select("driver_name").limit(1).scalar()
        )
    session_rows, global_rows, stored_rows = catalog.summary_views(table, name, session_mod.run_name("summary"))
    if session_rows.exceptAll(stored_rows).limit(1).count() or global_rows.exceptAll(stored_rows).limit(1).count():
        raise RuntimeError("views disagree")
    return stored_rows


# Estimates --------------------------------------------------------------------


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season, sketch estimates of distinct drivers and races."""
    return marts.approx_distinct_drivers(Inputs(spark, data_dir).wide)


def lap_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile lap time per circuit."""
    inp = Inputs(spark, data_dir)
    return laps.lap_time_quantiles(inp.current("lap_times"), inp.current("races"))


def frequent_lap_drivers(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``share`` of all lap rows."""
    return laps.frequent_lap_drivers(Inputs(spark, data_dir).current("lap_times"), share)


def teammate_network_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers grouped into connected teammate networks."""
    return network.teammate_network_components(Inputs(spark, data_dir).current("results"))


def points_finish_model(spark: SparkSession, data_dir: str, cutoff_year: int = 2020) -> DataFrame:
    """Probability that each entry from ``cutoff_year`` scores points, from pre-race facts."""
    inp = Inputs(spark, data_dir)
    feats = models.entry_features(inp.current("results"), inp.current("qualifying"), inp.current("races"))
    return models.points_finish_model(feats, cutoff_year)


def finish_position_forecast(spark: SparkSession, data_dir: str, cutoff_year: int = 2020) -> DataFrame:
    """Forecast finishing position of each entry from ``cutoff_year``, from pre-race facts."""
    inp = Inputs(spark, data_dir)
    feats = models.entry_features(inp.current("results"), inp.current("qualifying"), inp.current("races"), inp.current("lap_times"))
    return models.finish_position_forecast(feats, cutoff_year)


def constructor_career_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per team name: seasons, entries, wins, points and titles."""
    return marts.constructor_career_summary(Inputs(spark, data_dir).wide)
