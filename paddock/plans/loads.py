"""Load strategies: keep processed and presentation tables current as dated
deliveries arrive.

* Full load: ingest every feed whole and rebuild every table once.
* Partition overwrite: per delivery, replace the races it carries in the
  processed facts and the wide results, then recompute the standings of the
  seasons whose wide rows changed, from each season's whole history.
* Upsert: per delivery, merge every feed on its key, merge the wide results
  on race and driver, then merge recomputed standings; nothing is deleted.

Deliveries are loaded in date order, dimensions before facts, so facts join
against the dimension versions delivered with or before them. All tables of a
delivery and its line in the load log become visible in one step. A run that
stops leaves the state after the last finished delivery, and a restarted run
goes on from there.

Tables are partitioned so a delivery rewrites little: processed facts by a
range bucket of ``race_id`` (ids rise with the season, so a week's new races
share a bucket), wide results and standings by season. Buckets of all facts but
laps widen as ids rise, because every partition has a cost of its own.
"""

from __future__ import annotations

import contextlib
import datetime as dt
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session as session_mod
from ..functions.columns import load_stamp
from ..operators.dedup import highest_per_group, latest_per_key, missing_any, reject_missing
from ..sources import readers
from ..sources.feeds import FEEDS, LOAD_ORDER
from ..tables import writers
from ..tables.versions import Change, Versions
from . import asof, audits, ingest, marts

DEFAULT_BUCKET_WIDTH = 256
DATED_FEEDS = tuple(name for name in LOAD_ORDER if FEEDS[name].dated)
FACT_FEEDS = ("results", "pit_stops", "lap_times", "qualifying")


def processed(name: str) -> str:
    return f"processed/{name}"


def presentation(name: str) -> str:
    return f"presentation/{name}"


WIDE = presentation("race_results")
WIDE_KEY = ["race_id", "driver_id"]


def id_range(column: str, width: int) -> Column:
    """Range bucket of an id: ``floor(id / width)``."""
    return F.floor(F.col(column) / F.lit(width)).cast("bigint")


def id_bucket(column: str, width: int) -> Column:
    """Range bucket of an id. The first 32 buckets hold ``width`` ids each, later
    ones twice as many whenever the id doubles. The number of buckets thus hardly
    grows with the table, and none spans over a sixteenth of the ids below it."""
    place = id_range(column, width)
    merged = F.greatest(F.length(F.bin(place)) - 5, F.lit(0))
    return F.call_function("shiftleft", F.call_function("shiftright", place, merged), merged)


@dataclass(frozen=True)
class Layout:
    """Where one load's tables live: a processed and a presentation database
    under one folder of shared storage."""

    spark: SparkSession
    root: str
    processed_db: str
    presentation_db: str
    bucket_width: int = DEFAULT_BUCKET_WIDTH

    @classmethod
    def open(cls, spark: SparkSession, root: str, name: str, bucket_width: int = DEFAULT_BUCKET_WIDTH) -> "Layout":
        """The load called ``name`` in the folder ``root``. Every call finds the
        same tables and log, so a new process goes on where the last stopped."""
        layout = cls(spark, root, f"{name}_processed", f"{name}_presentation", bucket_width)
        writers.ensure_database(spark, layout.processed_db, f"{root}/processed")
        writers.ensure_database(spark, layout.presentation_db, f"{root}/presentation")
        return layout

    @classmethod
    def create(cls, spark: SparkSession, label: str = "load", bucket_width: int = DEFAULT_BUCKET_WIDTH) -> "Layout":
        """A new, empty load in the checkpoint storage."""
        return cls.open(spark, session_mod.run_folder(spark, label), session_mod.run_name(label), bucket_width)

    def processed(self, name: str) -> str:
        return f"{self.processed_db}.{name}"

    def presentation(self, name: str) -> str:
        return f"{self.presentation_db}.{name}"

    def race_bucket(self, feed: str) -> Column:
        """The partition of a fact. A race has a thousand laps but few other
        rows: laps keep narrow buckets, so that few of them are rewritten."""
        return (id_range if feed == "lap_times" else id_bucket)("race_id", self.bucket_width)


class Deliveries:
    """Feed rows grouped into dated deliveries."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = dict(raw)
        self._present: dict[str, set[str]] | None = None

    @property
    def present(self) -> dict[str, set[str]]:
        """Delivery dates per dated feed, found in one pass over the feeds.
        There is one date per delivery, so the map is small enough for the
        driver to plan the load with."""
        if self._present is None:
            names = [f for f in self.raw if FEEDS[f].dated]
            union = None
            for name in names:
                d = self.raw[name].where(F.col("file_date").isNotNull()).select(F.lit(name).alias("feed"), "file_date").distinct()
                union = d if union is None else union.unionByName(d)
            found: dict[str, set[str]] = {name: set() for name in names}
            if union is not None:
                for feed, file_date in union.collect():
                    found[feed].add(file_date)
            self._present = found
        return self._present

    def has(self, feed: str, file_date: str) -> bool:
        return file_date in self.present.get(feed, set())

    def dates(self, feeds: Iterable[str] | None = None, until: str | None = None) -> list[str]:
        """Delivery dates of the given feeds up to ``until``, ascending."""
        names = [f for f in (feeds or DATED_FEEDS) if f in self.present]
        found = set().union(*(self.present[f] for f in names)) if names else set()
        return sorted(d for d in found if until is None or d <= until)

    def batch(self, feed: str, file_date: str) -> DataFrame:
        return self.raw[feed].where(F.col("file_date") == F.lit(file_date))

    def whole(self, feed: str) -> DataFrame:
        return self.raw[feed]


def in_parallel(*steps: Callable[[], object]) -> list:
    """Run independent writes as concurrent Spark jobs and wait for all;
    the first failure is raised after every step has finished."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]


class _Load:
    """State shared by the strategies: layout, deliveries and load time.

    The tables lie under the layout's root in :class:`~paddock.tables.versions.Versions`.
    Each delivery is one change there, so its tables and its line in the log
    become visible together."""

    log_schema: str = ""

    def __init__(self, layout: Layout, deliveries: Deliveries, load_time: dt.datetime | str | None = None):
        self.layout = layout
        self.deliveries = deliveries
        self.load_time = load_time
        self.spark = layout.spark
        self.store = Versions(self.spark, f"{layout.root}/tables")
        # What steps read and write: the change being made, otherwise the latest version.
        self.tables: Versions | Change = self.store
        self.fixed_loaded = False

    @contextlib.contextmanager
    def changing(self, label: str) -> Iterator[Change]:
        """Write everything in this block, or nothing if it fails."""
        try:
            with self.store.change(label) as change:
                self.tables = change
                yield change
        finally:
            self.tables = self.store

    # processed dimensions ---------------------------------------------------

    def load_fixed_dimensions(self) -> None:
        """Circuits and teams are not dated: each run replaces them whole."""
        for name in ("circuits", "constructors"):
            if name in self.deliveries.raw:
                self.tables.replace(ingest.CONFORM[name](self.deliveries.whole(name), self.load_time), processed(name))

    def merge_dimension(self, name: str, file_date: str) -> None:
        """Races and drivers: the delivery's version of an id replaces the
        stored one; ids missing from the delivery survive."""
        if not self.deliveries.has(name, file_date):
            return
        key = FEEDS[name].key[0]
        batch = latest_per_key(reject_missing(self.deliveries.batch(name, file_date), [key]), [key])
        conform = ingest.races_conformed if name == "races" else ingest.drivers_conformed
        rows = conform(batch, self.load_time).withColumn("id_bucket", id_bucket(key, self.layout.bucket_width))
        writers.merge_into(
            rows, processed(name), [key], ["id_bucket"],
            partition_of={"id_bucket": id_bucket(key, self.layout.bucket_width)},
            check_unique=False, tables=self.tables,
        )

    def current(self, name: str) -> DataFrame:
        df = self.tables.read(processed(name))
        return df.drop("id_bucket") if "id_bucket" in df.columns else df

    def keep_rejected(self, file_date: str, feeds: Sequence[str]) -> None:
        """Keep the delivery's rows that lack key values, as JSON."""
        batches = {name: self.deliveries.batch(name, file_date) for name in feeds if self.deliveries.has(name, file_date)}
        if any(name in batches for name in audits.QUARANTINE_FEEDS):
            self.tables.overwrite_partitions(audits.rejected_rows(batches), processed("quarantine"), ["file_date"])

    # seasons ------------------------------------------------------------------

    def delivered_seasons(self, file_date: str) -> tuple[list, set]:
        """Seasons of the races in a results delivery: as the races stand now,
        and with those besides where wide rows of these races may be stored. A
        small table of races and seasons tells, so that no results are searched."""
        ids = self.deliveries.batch("results", file_date).where(F.col("race_id").isNotNull()).select("race_id").distinct()
        pairs = self.current("races").join(ids, "race_id", "left_semi").select("race_id", "race_year", F.lit(True).alias("now"))
        known = presentation("race_seasons")
        if self.tables.exists(known):
            stored = self.tables.read(known).join(ids, "race_id", "left_semi")
            pairs = pairs.unionByName(stored.select("race_id", "race_year", F.lit(False).alias("now")))
        # A season's races of one delivery: a short list.
        seasons = pairs.groupBy("race_year").agg(F.max("now").alias("now")).collect()
        fresh = pairs.groupBy("race_id", "race_year").agg(F.min("now").alias("now")).where("now").drop("now")
        self.tables.append(fresh.coalesce(1), known, file_date)
        return [r["race_year"] for r in seasons if r["now"]], {r["race_year"] for r in seasons}

    def wide_rows(self, results: DataFrame) -> DataFrame:
        wide = marts.wide_results(
            results, self.current("races"), self.current("circuits"), self.current("drivers"), self.current("constructors")
        )
        return wide.withColumn("ingestion_date", load_stamp(self.load_time)).select(*marts.WIDE_COLUMNS, "file_date")

    def season_history(self, seasons: Iterable) -> DataFrame:
        """The stored wide rows of some seasons."""
        return self.tables.read_partitions(WIDE, ["race_year"], [(s,) for s in seasons])

    def replace_standings(self, seasons: Iterable, marts_: Mapping[str, Callable[[DataFrame], DataFrame]]) -> None:
        """Recompute marts for the given seasons from their whole wide history
        and replace those season partitions."""
        seasons = list(seasons)
        if not seasons:
            return
        history = self.season_history(seasons)
        groups = self.spark.createDataFrame([(s,) for s in seasons], "race_year INT")
        in_parallel(*[
            lambda n=name, b=build: writers.replace_groups(
                b(history), presentation(n), ["race_year"], ["race_year"], groups=groups, stored_in={(s,) for s in seasons}, tables=self.tables
            )
            for name, build in marts_.items()
        ])

    # deliveries ---------------------------------------------------------------

    def load_steps(self, file_date: str, feeds: Sequence[str], presented: bool) -> tuple:
        """Write one delivery's tables; returns its line for the log."""
        raise NotImplementedError

    def load_delivery(self, file_date: str, feeds: Sequence[str] = LOAD_ORDER, presented: bool = True) -> None:
        """Load one delivery whole, or not at all if a step fails. A delivery
        loaded again changes nothing and is not logged twice."""
        with self.changing(file_date) as change:
            if not self.fixed_loaded and (presented or "circuits" in feeds or "constructors" in feeds):
                self.load_fixed_dimensions()
            entry = self.load_steps(file_date, feeds, presented)
            if file_date not in self.logged():
                change.log(entry)
        self.fixed_loaded = True

    def run(self, until: str | None = None, feeds: Sequence[str] = LOAD_ORDER, presentation: bool = True) -> DataFrame:
        """Load every delivery up to ``until`` in date order, skipping those
        already logged; returns the log."""
        feeds = [f for f in feeds if f in self.deliveries.raw]
        done = self.logged()
        for file_date in self.deliveries.dates(feeds, until):
            if file_date not in done:
                self.load_delivery(file_date, feeds, presentation)
        return self.log()

    # log and tables -------------------------------------------------------------

    def logged(self) -> set[str]:
        """Deliveries that a run need not load."""
        return {entry[0] for entry in self.store.entries()}

    def log(self) -> DataFrame:
        return self.spark.createDataFrame(self.store.entries(), self.log_schema)

    def table(self, name: str, presentation: bool = False) -> DataFrame | None:
        name = f"presentation/{name}" if presentation else processed(name)
        return self.store.read(name) if self.store.exists(name) else None

    def register(self) -> None:
        """Declare the stored tables in the layout's databases, for SQL."""
        for name in self.store.tables:
            layer, table = name.split("/")
            database = self.layout.processed_db if layer == "processed" else self.layout.presentation_db
            self.store.register(name, f"{database}.{table}")


STANDINGS = {"driver_standings": marts.driver_standings, "team_standings": marts.team_standings}


class PartitionOverwriteLoad(_Load):
    """Replace what each delivery touches: its races in the processed facts
    and wide results, then the standings of the seasons that changed."""

    log_schema = "file_date STRING, results_rows BIGINT, races_replaced BIGINT, seasons_touched BIGINT"
    # Recomputed for every season whose wide results change.
    season_marts = STANDINGS

    def replace_races(self, name: str, file_date: str) -> None:
        """Processed facts: every stored row of a race in the delivery is
        replaced by the delivery's rows of that race, repeats kept."""
        batch = reject_missing(self.deliveries.batch(name, file_date), ["race_id"])
        rows = batch.select(*FEEDS[name].columns, load_stamp(self.load_time).alias("ingestion_date"))
        rows = rows.withColumn("race_bucket", self.layout.race_bucket(name))
        writers.replace_groups(
            rows, processed(name), ["race_id"], ["race_bucket"],
            partition_of={"race_bucket": self.layout.race_bucket(name)}, tables=self.tables,
        )

    def upsert_qualifying(self, file_date: str) -> None:
        batch = latest_per_key(reject_missing(self.deliveries.batch("qualifying", file_date), FEEDS["qualifying"].required), ["qualify_id"])
        rows = batch.select(*FEEDS["qualifying"].columns, load_stamp(self.load_time).alias("ingestion_date"))
        rows = rows.withColumn("race_bucket", self.layout.race_bucket("qualifying"))
        writers.merge_into(rows, processed("qualifying"), ["qualify_id"], ["race_bucket"], tables=self.tables)

    def refresh_wide(self, file_date: str, stored_in: set) -> None:
        """Replace the wide rows of the delivery's races."""
        batch = reject_missing(self.deliveries.batch("results", file_date), ["race_id"])
        writers.replace_groups(
            self.wide_rows(batch), WIDE, ["race_id"], ["race_year"], groups=batch.select("race_id"),
            stored_in={(s,) for s in stored_in}, tables=self.tables,
        )

    def load_steps(self, file_date: str, feeds: Sequence[str], presented: bool) -> tuple:
        """Dimensions and facts (independent writes, run together), then the
        wide rows and standings that depend on them."""
        steps = [lambda n=name: self.merge_dimension(n, file_date) for name in ("races", "drivers") if name in feeds]
        steps += [
            lambda n=name: self.replace_races(n, file_date)
            for name in ("results", "pit_stops", "lap_times")
            if name in feeds and self.deliveries.has(name, file_date)
        ]
        if "qualifying" in feeds and self.deliveries.has("qualifying", file_date):
            steps.append(lambda: self.upsert_qualifying(file_date))
        steps.append(lambda: self.keep_rejected(file_date, feeds))
        has_results = "results" in feeds and self.deliveries.has("results", file_date)
        if has_results:
            # The log's counts read only the delivery, so they run alongside the writes.
            batch = reject_missing(self.deliveries.batch("results", file_date), ["race_id"])
            steps.append(lambda: batch.agg(F.count(F.lit(1)), F.count_distinct("race_id")).first())
        done = in_parallel(*steps)
        if not has_results:
            return (file_date, 0, 0, 0)
        now, stored = self.delivered_seasons(file_date) if "races" in feeds else ([], set())
        if presented and done[-1][1]:
            self.refresh_wide(file_date, stored)
            self.replace_standings(stored, self.season_marts)
        return (file_date, int(done[-1][0]), int(done[-1][1]), len([s for s in now if s is not None]))


class LeaderboardLoad(PartitionOverwriteLoad):
    """Also keeps the season summary and the scored finishes that the all-time
    leaderboards read. The finishes are built anew after every delivery, as a
    driver's or race's new version may change any of them."""

    season_marts = STANDINGS | {"driver_season_summary": marts.driver_season_summary}

    def load_steps(self, file_date: str, feeds: Sequence[str], presented: bool) -> tuple:
        entry = super().load_steps(file_date, feeds, presented)
        if self.tables.exists(processed("results")):
            scored = marts.calculated_results(*[self.current(name) for name in ("results", "drivers", "constructors", "races")])
            self.tables.replace(scored, presentation("calculated_results"))
        return entry


class UpsertLoad(_Load):
    """Merge every delivery on keys; never delete."""

    log_schema = "file_date STRING, inserted BIGINT, updated BIGINT"

    FACT_KEYS = {
        "results": ("result_id", "race_id"),
        "pit_stops": ("race_id", "driver_id", "stop"),
        "lap_times": ("race_id", "driver_id", "lap"),
        "qualifying": ("qualify_id", "race_id"),
    }

    def clean_batch(self, name: str, file_date: str) -> DataFrame:
        """The delivery's rows that have their keys, exact repeats collapsed."""
        batch = reject_missing(self.deliveries.batch(name, file_date), FEEDS[name].required).dropDuplicates()
        return highest_per_group(batch, ["race_id", "driver_id"], "result_id") if name == "results" else batch

    def merge_fact(self, name: str, file_date: str, counts: bool = False) -> writers.MergeCounts | None:
        """Merge one feed of one delivery into its processed table. A delivery
        that gives one key different values is rejected before any write."""
        rows = self.clean_batch(name, file_date).select(
            *FEEDS[name].columns, load_stamp(self.load_time).alias("ingestion_date")
        ).withColumn("race_bucket", self.layout.race_bucket(name))
        keys, place = list(self.FACT_KEYS[name]), ["race_bucket"]
        parts = {tuple(r) for r in rows.select(*place).distinct().collect()}
        merge = lambda: writers.merge_into(rows, processed(name), keys, place, counts=counts, stored_in=parts, tables=self.tables)
        if name != "results" or not self.tables.exists(processed(name)):
            return merge()
        stored = self.tables.read_partitions(processed(name), place, parts)
        return in_parallel(merge, lambda: self.keep_replaced(stored, rows, processed(name), keys, file_date))[0]

    def keep_replaced(self, stored: DataFrame, source: DataFrame, name: str, keys: Sequence[str], file_date: str) -> None:
        """Keep the stored rows that a delivery replaces, so that it can be
        withdrawn later."""
        replaced = stored.where(F.col("file_date") != F.lit(file_date)).join(source.select(*keys).distinct(), list(keys), "left_semi")
        self.tables.overwrite_partitions(replaced.withColumn("replaced_by", F.lit(file_date)), f"{name}_replaced", ["replaced_by"])

    def merge_wide(self, file_date: str, stored_in: set) -> None:
        """Merge the delivery's wide rows on race and driver."""
        wide = self.wide_rows(self.clean_batch("results", file_date).where(F.col("driver_id").isNotNull()))
        parts = {(s,) for s in stored_in}
        merge = lambda: writers.merge_into(wide, WIDE, WIDE_KEY, ["race_year"], check_unique=False, stored_in=parts, tables=self.tables)
        if not self.tables.exists(WIDE):
            merge()
            return
        stored = self.tables.read_partitions(WIDE, ["race_year"], parts)
        in_parallel(merge, lambda: self.keep_replaced(stored, wide, WIDE, WIDE_KEY, file_date))

    def merge_standings(self, seasons: Sequence, changed: set) -> None:
        """Recompute the standings of the delivery's seasons, and the season
        summary wherever wide rows changed, and merge them.
        The summary is defined over all seasons; those without a changed wide
        row are already current."""
        if not self.tables.exists(WIDE):
            return

        def merge(name, build, group, of):
            if not of:
                return
            writers.merge_into(
                build(self.season_history(of)), presentation(name), group, ["race_year"],
                null_safe=True, check_unique=False, stored_in={(s,) for s in of}, tables=self.tables,
            )

        in_parallel(
            lambda: merge("driver_standings", marts.driver_standings, marts.DRIVER_STANDINGS_GROUP, seasons),
            lambda: merge("team_standings", marts.team_standings, marts.TEAM_STANDINGS_GROUP, seasons),
            lambda: merge("season_summary", marts.driver_season_summary, marts.SUMMARY_KEY, changed),
        )

    def load_steps(self, file_date: str, feeds: Sequence[str], presented: bool) -> tuple:
        """Dimensions and facts (independent writes, run together), then the
        wide rows and standings that depend on them."""
        steps = [lambda n=name: self.merge_dimension(n, file_date) for name in ("races", "drivers") if name in feeds]
        steps.append(lambda: self.keep_rejected(file_date, feeds))
        facts = [name for name in FACT_FEEDS if name in feeds and self.deliveries.has(name, file_date)]
        steps += [lambda n=name: self.merge_fact(n, file_date, counts=n == "results") for name in facts]
        done = in_parallel(*steps)
        counts = done[len(steps) - len(facts) + facts.index("results")] if "results" in facts else None
        if counts is None or counts.inserted + counts.updated == 0:
            # No results row survived cleaning: nothing was merged.
            return (file_date, None, None)
        if presented:
            seasons, stored = self.delivered_seasons(file_date)
            self.merge_wide(file_date, stored)
            self.merge_standings(seasons, stored)
        return (file_date, counts.inserted, counts.updated)

    def log(self) -> DataFrame:
        """One line for each delivery with a results merge."""
        return super().log().where(F.col("inserted").isNotNull())

    def withdraw(self, file_date: str) -> None:
        """Take a results delivery back out, as if it had never arrived. Its
        rows give way to the latest version that another delivery brought, or
        go if there is none. Wide results follow, and the standings of their
        seasons are recomputed. All of this is one change. The withdrawal is
        logged, so that a restart does not load the delivery."""
        with self.changing(f"{file_date} withdrawn") as change:
            self._restore(processed("results"), list(self.FACT_KEYS["results"]), "race_bucket", file_date)
            if self.tables.exists(WIDE):
                seasons = self._restore(WIDE, WIDE_KEY, "race_year", file_date)
                self.replace_standings(seasons, STANDINGS | {"season_summary": marts.driver_season_summary})
            if file_date not in self.logged():
                change.log((file_date, None, None))

    def refresh_dimensions(self) -> list:
        """Carry the latest races, drivers, circuits and teams into the stored
        wide results, as if every delivery had been joined with them. Only
        seasons in which a row changes are rewritten, with their standings;
        returns them."""
        results, past = self.current("results"), f"{processed('results')}_replaced"
        if self.tables.exists(past):
            results = results.unionByName(self.tables.read(past).select(*results.columns))
        fresh = latest_per_key(self.wide_rows(results.where(F.col("driver_id").isNotNull())), WIDE_KEY)
        fresh = session_mod.kept(fresh, "wide")
        old, new = self.tables.read(WIDE).drop("ingestion_date"), fresh.drop("ingestion_date")
        changed = old.exceptAll(new).unionByName(new.exceptAll(old))
        parts = {tuple(r) for r in changed.select("race_year").distinct().collect()}
        if not parts:
            return []
        with self.changing("dimensions refreshed") as change:
            written = change.overwrite_partitions(fresh.where(writers.partition_filter(["race_year"], parts)), WIDE, ["race_year"])
            change.drop_partitions(WIDE, ["race_year"], parts - written)
            change.append(fresh.select("race_id", "race_year").distinct(), presentation("race_seasons"), "refreshed")
            seasons = [p[0] for p in parts]
            self.replace_standings(seasons, STANDINGS | {"season_summary": marts.driver_season_summary})
        return seasons

    def _restore(self, name: str, keys: list[str], partition: str, file_date: str) -> set:
        """Put back what a delivery replaced in one table; returns the
        partitions rewritten."""
        if not self.tables.exists(name):
            return set()
        own = F.col("file_date") == F.lit(file_date)
        stored, past = self.tables.read(name), f"{name}_replaced"
        withdrawn = stored.where(own)
        back = stored.limit(0)
        if self.tables.exists(past):
            replaced = self.tables.read(past)
            back = latest_per_key(replaced.where(~own).join(withdrawn.select(*keys), keys, "left_semi"), keys).select(*stored.columns)
            # Later deliveries may have replaced rows of this one.
            changed = {(r[0],) for r in replaced.where(own).select("replaced_by").distinct().collect()}
            if changed:
                left = replaced.where(writers.partition_filter(["replaced_by"], changed) & ~own)
                self.tables.drop_partitions(past, ["replaced_by"], changed - self.tables.overwrite_partitions(left, past, ["replaced_by"]))
        parts = {tuple(r) for r in withdrawn.select(partition).unionByName(back.select(partition)).distinct().collect()}
        if parts:
            rows = stored.where(writers.partition_filter([partition], parts)).where(~own).unionByName(back)
            self.tables.drop_partitions(name, [partition], parts - self.tables.overwrite_partitions(rows, name, [partition]))
        return {p[0] for p in parts}


class DatedFolders(Deliveries):
    """Deliveries as raw files, in ``root/<file_date>/<feed>``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self._present = readers.dated_feeds(spark, root)
        self.raw = dict.fromkeys(self._present)

    def batch(self, feed: str, file_date: str) -> DataFrame:
        return readers.scan_dated_batch(self.spark, self.root, file_date, feed)


class FolderLoad(UpsertLoad):
    """Merge raw feed files folder by folder into the processed tables, and
    log what each feed brought. Only folders not yet loaded are read."""

    log_schema = "file_date STRING, feed STRING, rows_read BIGINT, rows_rejected BIGINT, rows_stored BIGINT"

    def load_delivery(self, file_date: str, feeds: Sequence[str] = LOAD_ORDER, presented: bool = False) -> None:
        with self.changing(file_date) as change:
            here = [name for name in feeds if self.deliveries.has(name, file_date)]
            for name in here:
                if not FEEDS[name].dated:
                    change.replace(ingest.CONFORM[name](self.deliveries.batch(name, file_date), self.load_time), processed(name))
            self.load_steps(file_date, [name for name in here if FEEDS[name].dated], presented)

            def counted(name: str) -> tuple:
                rejected = missing_any(FEEDS[name].required) if FEEDS[name].dated else F.lit(False)
                read = self.deliveries.batch(name, file_date).agg(F.count(F.lit(1)), F.count_if(rejected)).first()
                stored = change.read(processed(name)).count() if change.exists(processed(name)) else 0
                return (file_date, name, *read, stored)

            for entry in in_parallel(*[lambda n=name: counted(n) for name in here]):
                change.log(entry)

    def run(self, until: str | None = None, feeds: Sequence[str] = LOAD_ORDER, presentation: bool = False) -> DataFrame:
        done = self.logged()
        for file_date in self.deliveries.dates(feeds, until):
            if file_date not in done:
                self.load_delivery(file_date, feeds, presentation)
        self.register()
        return self.log()

    def log(self) -> DataFrame:
        return _Load.log(self)


def full_load(layout: Layout, raw: Mapping[str, DataFrame], load_time=None) -> DataFrame:
    """Ingest every feed whole and build every presentation table once, in
    dependency order, each written once and read back by its dependents.
    Returns one row per written table with its row count."""
    spark = layout.spark
    counts = []

    def write(name: str, df: DataFrame, table: str, partition_cols: Sequence[str] = ()) -> DataFrame:
        writers.replace_table(df, table, partition_cols)
        stored = spark.table(table)
        counts.append((name, stored.count()))
        return stored

    processed = {}
    for name in LOAD_ORDER:
        if name in raw:
            rows = ingest.CONFORM[name](raw[name], load_time)
            parts = ("race_bucket",) if name in FACT_FEEDS else ()
            if parts:
                rows = rows.withColumn("race_bucket", layout.race_bucket(name))
            stored = write(f"ingest_{name}", rows, layout.processed(name), parts)
            processed[name] = stored.drop("race_bucket") if parts else stored
    wide = write(
        "race_results",
        marts.race_results(processed["results"], processed["races"], processed["circuits"], processed["drivers"], processed["constructors"], load_time),
        layout.presentation("race_results"),
        ("race_year",),
    )
    write("driver_season_summary", marts.driver_season_summary(wide), layout.presentation("driver_season_summary"))
    write("driver_standings", marts.driver_standings(wide), layout.presentation("driver_standings"))
    write("team_standings", marts.team_standings(wide), layout.presentation("team_standings"))
    calculated = marts.calculated_results(processed["results"], processed["drivers"], processed["constructors"], processed["races"])
    writers.rebuild_table_as(spark, layout.presentation("calculated_results"), calculated)
    counts.append(("calculated_results", spark.table(layout.presentation("calculated_results")).count()))
    return spark.createDataFrame(counts, "table_name STRING, row_count BIGINT")


# Reference SQL (DuckDB dialect, over the delivered feeds registered as views
# under their feed names) for the load logs of a run over every delivery.

INCREMENTAL_LOAD_LOG_SQL = """
WITH dates AS (
  SELECT file_date FROM races UNION SELECT file_date FROM drivers UNION SELECT file_date FROM results
  UNION SELECT file_date FROM pit_stops UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM qualifying
),
batch AS (SELECT file_date, race_id FROM results WHERE race_id IS NOT NULL),
races_then AS (
  SELECT d.file_date, r.race_id, r.season FROM dates d JOIN races r ON r.file_date <= d.file_date
  WHERE r.race_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY d.file_date, r.race_id ORDER BY r.file_date DESC) = 1
)
SELECT d.file_date,
       (SELECT count(*) FROM batch b WHERE b.file_date = d.file_date) AS results_rows,
       (SELECT count(DISTINCT race_id) FROM batch b WHERE b.file_date = d.file_date) AS races_replaced,
       (SELECT count(DISTINCT t.season) FROM races_then t
         WHERE t.file_date = d.file_date AND t.race_id IN (SELECT race_id FROM batch b WHERE b.file_date = d.file_date)) AS seasons_touched
FROM dates d WHERE d.file_date IS NOT NULL
"""

UPSERT_LOAD_LOG_SQL = """
WITH clean AS (
  SELECT * FROM (SELECT DISTINCT * FROM results WHERE result_id IS NOT NULL AND race_id IS NOT NULL) d
  WHERE driver_id IS NULL
     OR result_id = (SELECT max(x.result_id) FROM results x WHERE x.result_id IS NOT NULL
                     AND x.file_date = d.file_date AND x.race_id = d.race_id AND x.driver_id = d.driver_id)
)
SELECT c.file_date,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM clean e WHERE e.result_id = c.result_id AND e.race_id = c.race_id AND e.file_date < c.file_date)) AS inserted,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM clean e WHERE e.result_id = c.result_id AND e.race_id = c.race_id AND e.file_date < c.file_date)) AS updated
FROM clean c GROUP BY c.file_date
"""

# What a load of every dated folder logs.
FOLDER_LOAD_LOG_SQL = """
WITH first AS (
  SELECT min(file_date) AS file_date FROM (
    SELECT file_date FROM races UNION SELECT file_date FROM drivers UNION SELECT file_date FROM results
    UNION SELECT file_date FROM pit_stops UNION SELECT file_date FROM lap_times UNION SELECT file_date FROM qualifying)
),
clean_results AS (
  SELECT DISTINCT file_date, result_id, race_id FROM results r WHERE result_id IS NOT NULL AND race_id IS NOT NULL
  AND (driver_id IS NULL OR result_id = (SELECT max(x.result_id) FROM results x WHERE x.result_id IS NOT NULL
       AND x.file_date = r.file_date AND x.race_id = r.race_id AND x.driver_id = r.driver_id))
),
keyed AS (
  SELECT 'races' AS feed, file_date, CAST(race_id AS VARCHAR) AS key, race_id IS NULL AS bad FROM races
  UNION ALL SELECT 'drivers', file_date, CAST(driver_id AS VARCHAR), driver_id IS NULL FROM drivers
  UNION ALL SELECT 'results', file_date, NULL, result_id IS NULL OR race_id IS NULL FROM results
  UNION ALL SELECT 'pit_stops', file_date, concat_ws('/', race_id, driver_id, stop), race_id IS NULL OR driver_id IS NULL OR stop IS NULL FROM pit_stops
  UNION ALL SELECT 'lap_times', file_date, concat_ws('/', race_id, driver_id, lap), race_id IS NULL OR driver_id IS NULL OR lap IS NULL FROM lap_times
  UNION ALL SELECT 'qualifying', file_date, concat_ws('/', qualify_id, race_id), qualify_id IS NULL OR race_id IS NULL FROM qualifying
),
read AS (SELECT file_date, feed, count(*) AS rows_read, count(*) FILTER (WHERE bad) AS rows_rejected FROM keyed WHERE file_date IS NOT NULL GROUP BY file_date, feed),
stored AS (
  SELECT feed, file_date, key FROM keyed WHERE NOT bad AND feed <> 'results'
  UNION ALL SELECT 'results', file_date, concat_ws('/', result_id, race_id) FROM clean_results
)
SELECT r.*, (SELECT count(DISTINCT s.key) FROM stored s WHERE s.feed = r.feed AND s.file_date <= r.file_date) AS rows_stored FROM read r
UNION ALL SELECT file_date, 'circuits', (SELECT count(*) FROM circuits), 0, (SELECT count(*) FROM circuits) FROM first
UNION ALL SELECT file_date, 'constructors', (SELECT count(*) FROM constructors), 0, (SELECT count(*) FROM constructors) FROM first
"""


def backfill(load: _Load, until: str) -> None:
    """Seed a load's tables with their state after delivery ``until`` in one
    pass (:mod:`paddock.plans.asof`) and log those deliveries as finished,
    so the load continues delivery by delivery from there. This replaces a
    replay of every earlier delivery."""
    layout, raw = load.layout, load.deliveries.raw
    with load.changing(until) as change:
        load.load_fixed_dimensions()
        for name in ("races", "drivers"):
            if name in raw:
                key = FEEDS[name].key[0]
                current = ingest.CONFORM[name](raw[name].where(F.col("file_date") <= F.lit(until)), load.load_time)
                change.replace(current.withColumn("id_bucket", id_bucket(key, layout.bucket_width)), processed(name), ["id_bucket"])
        rejected = audits.rejected_rows({n: df.where(F.col("file_date") <= F.lit(until)) for n, df in raw.items() if n in audits.QUARANTINE_FEEDS})
        change.replace(rejected, processed("quarantine"), ["file_date"])
        upsert = isinstance(load, UpsertLoad)
        for name in FACT_FEEDS:
            if name not in raw:
                continue
            if upsert:
                rows = asof.upserted(raw[name], name, UpsertLoad.FACT_KEYS[name], until, load.load_time)
            elif name == "qualifying":
                rows = asof.upserted(raw[name], name, ["qualify_id"], until, load.load_time)
            else:
                rows = asof.replaced_by_race(raw[name], until, load.load_time).select(*FEEDS[name].columns, "ingestion_date")
            change.replace(rows.withColumn("race_bucket", layout.race_bucket(name)), processed(name), ["race_bucket"])
            if upsert and name == "results":
                past = asof.replaced_versions(asof.clean_batches(raw[name], name, until), UpsertLoad.FACT_KEYS[name])
                past = past.select(*FEEDS[name].columns, load_stamp(load.load_time).alias("ingestion_date"), layout.race_bucket(name).alias("race_bucket"), "replaced_by")
                change.replace(past, f"{processed(name)}_replaced", ["replaced_by"])
        if "results" in raw and "races" in raw and "drivers" in raw:
            dims = (raw["results"], raw["races"], raw["drivers"], load.current("circuits"), load.current("constructors"))
            if upsert:
                produced = session_mod.kept(asof.produced_wide_rows(*dims, until, load.load_time), "produced")
                wide = latest_per_key(produced, WIDE_KEY)
                change.replace(asof.replaced_versions(produced, WIDE_KEY), f"{WIDE}_replaced", ["replaced_by"])
                refreshes = asof.refreshed_seasons(raw["results"], raw["races"], until)
                tables = {
                    "driver_standings": asof.driver_standings_upsert(produced, refreshes),
                    "team_standings": asof.team_standings_upsert(produced, refreshes),
                    "season_summary": asof.season_summary_upsert(produced),
                }
            else:
                wide = asof.race_results_incremental(*dims, until, load.load_time)
                tables = {name: build(wide) for name, build in load.season_marts.items()}
            change.replace(wide, WIDE, ["race_year"])
            change.append(change.read(WIDE).select("race_id", "race_year").distinct(), presentation("race_seasons"), until)
            for name, df in tables.items():
                change.replace(df, presentation(name), ["race_year"])
        nothing = (None,) * (len(load.log_schema.split(",")) - 1)
        for file_date in load.deliveries.dates(until=until):
            change.log((file_date, *nothing))
