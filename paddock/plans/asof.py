"""The state of a load after delivery D, computed in one pass.

Loading deliveries one by one (:mod:`paddock.plans.loads`) is how tables are
kept current as deliveries arrive. Rebuilding the state at some delivery D
from scratch - a backfill, an audit, a report "as of" D - does not need to
replay the deliveries one after another: every strategy has a closed form
over the delivered rows, which Spark evaluates with a few shuffles:

* replace by race: per race, the rows of the latest delivery carrying it;
* upsert: per key, the version of the latest delivery carrying it;
* dimensions as of a delivery: per id, the latest version not after it
  (an as-of join, planned as an equi-join on the id plus a bounded
  version filter, since an id has one version per delivery at most);
* recomputed-and-merged aggregates (standings merged after each delivery):
  running sums over what each delivery adds to a group and takes away from it,
  then per group the state of the last refresh that found it.

The tests hold these equal to the tables the loaders write.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import load_stamp
from ..operators.dedup import keep_first, latest_per_key, reject_missing
from ..operators.ranking import rank_in_group
from ..session import kept
from ..sources.feeds import FEEDS
from . import ingest, marts
from .ingest import CURRENT_CIRCUITS_SQL, CURRENT_CONSTRUCTORS_SQL, CURRENT_DRIVERS_SQL, CURRENT_RACES_SQL, LOAD_TIME_SQL

AT = "__asof_at"


def _until(df: DataFrame, until: str | None) -> DataFrame:
    return df if until is None else df.where(F.col("file_date") <= F.lit(until))


def replaced_by_race(raw: DataFrame, until: str | None = None, load_time=None) -> DataFrame:
    """Per race, exactly the rows of the latest delivery (up to ``until``)
    carrying it, repeats kept: the partition-overwrite load's table."""
    rows = reject_missing(_until(raw, until), ["race_id"])
    latest = F.max("file_date").over(Window.partitionBy("race_id"))
    return rows.withColumn(AT, latest).where(F.col("file_date") == F.col(AT)).drop(AT).withColumn(
        "ingestion_date", load_stamp(load_time)
    )


def clean_batches(raw: DataFrame, feed: str, until: str | None = None) -> DataFrame:
    """Every delivery cleaned as an upsert load cleans it: keys present,
    copies collapsed and, for results, one result per race and driver."""
    rows = reject_missing(_until(raw, until), FEEDS[feed].required)
    if feed == "results":
        rows = latest_per_key(rows, ["result_id", "file_date"])
        top = F.max(F.when(F.col("driver_id").isNotNull(), F.col("result_id"))).over(
            Window.partitionBy("file_date", "race_id", "driver_id")
        )
        return rows.withColumn(AT, top).where(F.col("driver_id").isNull() | (F.col("result_id") == F.col(AT))).drop(AT)
    return rows.dropDuplicates()


def upserted(raw: DataFrame, feed: str, keys: Sequence[str], until: str | None = None, load_time=None) -> DataFrame:
    """Per key, the version of the latest delivery carrying it: the upsert
    load's table."""
    clean = clean_batches(raw, feed, until)
    return latest_per_key(clean, keys).select(*FEEDS[feed].columns, load_stamp(load_time).alias("ingestion_date"))


def dimension_as_of(versions: DataFrame, key: str, at: DataFrame) -> DataFrame:
    """For each (key, delivery date) in ``at``, the dimension's latest
    version delivered on or before that date. ``versions`` holds one row per
    key and delivery; the result keeps the delivery date as ``file_date``."""
    pairs = at.select(key, F.col("file_date").alias(AT)).distinct()
    v = versions.withColumnRenamed("file_date", "version_date")
    matched = pairs.join(v, key, "inner").where(F.col("version_date") <= F.col(AT))
    chosen = keep_first(matched, [key, AT], [F.col("version_date").desc()])
    return chosen.withColumnRenamed(AT, "file_date")


def _versions(raw: DataFrame, feed: str, until: str | None, load_time) -> DataFrame:
    key = FEEDS[feed].key[0]
    rows = latest_per_key(reject_missing(_until(raw, until), [key]), [key, "file_date"])
    conform = ingest.races_conformed if feed == "races" else ingest.drivers_conformed
    return conform(rows, load_time)


def wide_as_of(rows: DataFrame, raw_races: DataFrame, raw_drivers: DataFrame, circuits: DataFrame, constructors: DataFrame, until: str | None, load_time=None) -> DataFrame:
    """Wide rows for result rows of known deliveries, each joined with the
    race and driver versions current at its own delivery."""
    races_at = dimension_as_of(_versions(raw_races, "races", until, load_time), "race_id", rows)
    drivers_at = dimension_as_of(_versions(raw_drivers, "drivers", until, load_time), "driver_id", rows)
    r = rows.select(
        "result_id", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("finish_time").alias("time"), "points", "position", "file_date",
    )
    wide = r.join(races_at.select("race_id", "file_date", "race_name", "race_year", "race_timestamp", "circuit_id"), ["race_id", "file_date"], "inner")
    wide = wide.join(circuits.select("circuit_id", "circuit_location"), "circuit_id", "inner")
    wide = wide.join(drivers_at.select("driver_id", "file_date", "driver_name", "number", "nationality"), ["driver_id", "file_date"], "inner")
    wide = wide.join(constructors.select("constructor_id", "constructor_name"), "constructor_id", "inner")
    return wide.withColumn("ingestion_date", load_stamp(load_time)).select(*marts.WIDE_COLUMNS, "file_date")


def race_results_incremental(raw_results, raw_races, raw_drivers, circuits, constructors, until=None, load_time=None) -> DataFrame:
    """Wide results after partition-overwrite loads up to ``until``."""
    rows = replaced_by_race(raw_results, until)
    return wide_as_of(rows, raw_races, raw_drivers, circuits, constructors, until, load_time)


def race_results_upsert(raw_results, raw_races, raw_drivers, circuits, constructors, until=None, load_time=None) -> DataFrame:
    """Wide results after upsert loads up to ``until``: per race and driver,
    the row produced by the latest delivery that produced one."""
    produced = produced_wide_rows(raw_results, raw_races, raw_drivers, circuits, constructors, until, load_time)
    return latest_per_key(produced, ["race_id", "driver_id"])


def produced_wide_rows(raw_results, raw_races, raw_drivers, circuits, constructors, until=None, load_time=None) -> DataFrame:
    """The wide rows each delivery's upsert produces, tagged with it."""
    clean = clean_batches(raw_results, "results", until).where(F.col("driver_id").isNotNull())
    return wide_as_of(clean, raw_races, raw_drivers, circuits, constructors, until, load_time)


def replaced_versions(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The rows that a later delivery replaced, with that delivery in ``replaced_by``."""
    following = F.lead("file_date").over(Window.partitionBy(*keys).orderBy("file_date"))
    return rows.withColumn("replaced_by", following).where(F.col("replaced_by").isNotNull())


def merged_standings(
    produced: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    refreshes: DataFrame | None = None,
) -> DataFrame:
    """Season totals recomputed after each delivery and merged on ``group``
    (nothing deleted), in closed form.

    ``produced`` holds the rows each delivery wrote into a table keyed on race
    and driver. A row counts from its delivery until the next one that writes
    the same key, whichever season that one is in. So it adds to its group's
    totals at one date and takes the same away at another, and running sums
    over these changes give every state of a group from one read of the rows.

    ``refreshes`` holds the (race_year, file_date) at which a season was
    recomputed; by default that is whenever it changed. Per group, the values
    and the rank of the last refresh that found it are kept.
    """
    following = F.lead("file_date").over(Window.partitionBy("race_id", "driver_id").orderBy("file_date"))
    spans = produced.select(*dict.fromkeys([*group, "race_name", "points", "position"]), "file_date", following.alias("until"))
    signed = spans.withColumn("change", F.explode(F.array(
        F.struct(F.col("file_date").alias("at"), F.lit(1).alias("sign")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign")),
    ))).where("change.at is not null").select("*", "change.at", "change.sign")
    # Races of one name count once, from the first row to the last.
    by_name = signed.groupBy(*group, "race_name", "at").agg(
        F.sum("sign").alias("rows"),
        F.sum(F.when(F.col("points").isNotNull(), F.col("sign"))).alias("scored"),
        F.sum(F.col("sign") * F.col("points")).alias("points"),
        F.sum(F.when(F.col("position") == 1, F.col("sign"))).alias("wins"),
    )
    so_far = F.sum("rows").over(Window.partitionBy(*group, "race_name").orderBy("at"))
    seen = (so_far > 0).cast("int") - (so_far - F.col("rows") > 0).cast("int")
    changes = by_name.withColumn("races", F.when(F.col("race_name").isNotNull(), seen))
    sums = ["rows", "scored", "points", "wins", "races"]
    totals = changes.groupBy(*group, "at").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in sums])
    timeline = Window.partitionBy(*group).orderBy("at")
    totals = totals.select(*group, "at", F.lead("at").over(timeline).alias("until"), *[F.sum(c).over(timeline).alias(c) for c in sums])
    # One row for each group and delivery that changed it.
    states = kept(totals, "standings")

    refreshes = states.select("race_year", F.col("at").alias("seen")) if refreshes is None else refreshes.select("race_year", F.col("file_date").alias("seen"))
    refreshes = refreshes.distinct().withColumnRenamed("race_year", "season")
    present = states.where("rows > 0")
    # A few dates for each season: the last refresh before a group changed.
    ends = present.select("race_year", "until").distinct()
    last = ends.join(refreshes, ends["race_year"].eqNullSafe(refreshes["season"]) & (F.col("until").isNull() | (F.col("seen") < F.col("until"))))
    needed = last.groupBy("season", "until").agg(F.max("seen").alias("seen")).select("season", "seen").distinct()
    during = (F.col("at") <= F.col("seen")) & (F.col("until").isNull() | (F.col("seen") < F.col("until")))
    found = present.join(needed, present["race_year"].eqNullSafe(needed["season"]) & during).select(
        *group, "seen", F.col("races").cast("bigint").alias("total_races"),
        F.when(F.col("scored") > 0, F.col("points")).cast("double").alias("total_points"), F.col("wins").cast("bigint").alias("wins"),
    )
    ranked = rank_in_group(found, ["race_year", "seen"], order)
    return keep_first(ranked, list(group), [F.col("seen").desc()]).drop("seen")


def refreshed_seasons(raw_results: DataFrame, raw_races: DataFrame, until: str | None = None) -> DataFrame:
    """The seasons of each results delivery's races, as known then."""
    delivered = reject_missing(_until(raw_results, until), ["race_id"]).select("race_id", "file_date").distinct()
    return dimension_as_of(_versions(raw_races, "races", until, None), "race_id", delivered).select("race_year", "file_date").distinct()


def driver_standings_upsert(produced: DataFrame, refreshes: DataFrame) -> DataFrame:
    merged = merged_standings(produced, marts.DRIVER_STANDINGS_GROUP, ["total_points", "wins"], refreshes)
    return merged.select(*marts.DRIVER_STANDINGS_GROUP, "total_points", "wins", "rank")


def team_standings_upsert(produced: DataFrame, refreshes: DataFrame) -> DataFrame:
    merged = merged_standings(produced, marts.TEAM_STANDINGS_GROUP, ["total_points", "wins"], refreshes)
    return merged.select(*marts.TEAM_STANDINGS_GROUP, "total_points", "wins", "rank")


def season_summary_upsert(produced: DataFrame) -> DataFrame:
    merged = merged_standings(produced, marts.SUMMARY_KEY, ["total_points"])
    return merged.select(*marts.SUMMARY_KEY, "total_races", "total_points", "rank")


# Reference SQL (DuckDB dialect, over the delivered feeds registered as views
# under their feed names), for the state after the last delivery.

RESULTS_BATCH_OVERWRITE_SQL = f"""
SELECT *, {LOAD_TIME_SQL} AS ingestion_date FROM results
WHERE race_id IS NOT NULL
QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id)
"""

LAP_TIMES_BATCH_OVERWRITE_SQL = f"""
SELECT *, {LOAD_TIME_SQL} AS ingestion_date FROM lap_times
WHERE race_id IS NOT NULL
QUALIFY file_date = max(file_date) OVER (PARTITION BY race_id)
"""

LOADED_BATCHES_SQL = f"SELECT file_date, count(*) AS row_count FROM ({RESULTS_BATCH_OVERWRITE_SQL}) GROUP BY file_date"

CLEAN_RESULTS_BATCHES_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM results WHERE result_id IS NOT NULL AND race_id IS NOT NULL) d
WHERE driver_id IS NULL
   OR result_id = (SELECT max(x.result_id) FROM results x WHERE x.result_id IS NOT NULL
                   AND x.file_date = d.file_date AND x.race_id = d.race_id AND x.driver_id = d.driver_id)
"""

RESULTS_BATCH_UPSERT_SQL = f"""
SELECT *, {LOAD_TIME_SQL} AS ingestion_date FROM ({CLEAN_RESULTS_BATCHES_SQL})
QUALIFY row_number() OVER (PARTITION BY result_id, race_id ORDER BY file_date DESC) = 1
"""

DUPLICATE_RESULT_KEYS_SQL = f"""
SELECT race_id, driver_id, count(*) AS row_count FROM ({RESULTS_BATCH_UPSERT_SQL})
GROUP BY race_id, driver_id HAVING count(*) > 1
"""

PIT_STOPS_BATCH_UPSERT_SQL = f"""
SELECT *, {LOAD_TIME_SQL} AS ingestion_date FROM pit_stops
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND stop IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, stop ORDER BY file_date DESC) = 1
"""

QUALIFYING_BATCH_UPSERT_SQL = f"""
SELECT *, {LOAD_TIME_SQL} AS ingestion_date FROM qualifying
WHERE qualify_id IS NOT NULL AND race_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY qualify_id, race_id ORDER BY file_date DESC) = 1
"""

_VERSIONS_SQL = """
race_versions AS (
  SELECT DISTINCT race_id, season AS race_year, race_name, circuit_id, file_date,
    CASE WHEN regexp_full_match(race_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
          AND regexp_full_match(race_time, '[0-9]{2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(race_date || ' ' || race_time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp
  FROM races WHERE race_id IS NOT NULL
),
driver_versions AS (
  SELECT DISTINCT driver_id, name.forename || ' ' || name.surname AS driver_name, car_number AS number,
         nationality, file_date
  FROM drivers WHERE driver_id IS NOT NULL
)
"""


def _wide_asof_sql(rows_sql: str) -> str:
    return f"""
WITH rows AS ({rows_sql}),
cur_circuits AS ({CURRENT_CIRCUITS_SQL}),
cur_constructors AS ({CURRENT_CONSTRUCTORS_SQL}),
{_VERSIONS_SQL}
SELECT r.result_id, r.race_id, r.driver_id, ra.race_name, ra.race_year, ra.race_timestamp,
       c.circuit_location, d.driver_name, d.number, d.nationality, co.constructor_name,
       r.grid, r.fastest_lap, r.finish_time AS time, r.points, r.position,
       {LOAD_TIME_SQL} AS ingestion_date, r.file_date
FROM rows r
ASOF JOIN race_versions ra ON r.race_id = ra.race_id AND r.file_date >= ra.file_date
JOIN cur_circuits c ON ra.circuit_id = c.circuit_id
ASOF JOIN driver_versions d ON r.driver_id = d.driver_id AND r.file_date >= d.file_date
JOIN cur_constructors co ON r.constructor_id = co.constructor_id
"""


RACE_RESULTS_INCREMENTAL_SQL = _wide_asof_sql(RESULTS_BATCH_OVERWRITE_SQL)

PRODUCED_WIDE_ROWS_SQL = _wide_asof_sql(f"SELECT * FROM ({CLEAN_RESULTS_BATCHES_SQL}) WHERE driver_id IS NOT NULL")

RACE_RESULTS_UPSERT_SQL = f"""
SELECT * FROM ({PRODUCED_WIDE_ROWS_SQL})
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id ORDER BY file_date DESC) = 1
"""

DRIVER_STANDINGS_INCREMENTAL_SQL = f"""
SELECT driver_name, race_year, nationality, constructor_name, sum(points) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                    count(*) FILTER (WHERE position = 1) DESC) AS rank
FROM ({RACE_RESULTS_INCREMENTAL_SQL}) GROUP BY driver_name, race_year, nationality, constructor_name
"""

TEAM_STANDINGS_INCREMENTAL_SQL = f"""
SELECT constructor_name, race_year, sum(points) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                    count(*) FILTER (WHERE position = 1) DESC) AS rank
FROM ({RACE_RESULTS_INCREMENTAL_SQL}) GROUP BY constructor_name, race_year
"""

DRIVER_STANDINGS_BY_BATCH_SQL = f"""
SELECT driver_name, race_year, nationality, constructor_name, file_date, sum(points) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                    count(*) FILTER (WHERE position = 1) DESC) AS rank
FROM ({RACE_RESULTS_INCREMENTAL_SQL}) GROUP BY driver_name, race_year, nationality, constructor_name, file_date
"""

DELETE_LATEST_SEASON_SQL = f"""
WITH wide AS ({RACE_RESULTS_INCREMENTAL_SQL})
SELECT * FROM wide
WHERE race_year IS NULL OR race_year <> (SELECT max(race_year) FROM wide)
"""

# Every cleaned delivery of results, joined with the latest races and drivers.
REFRESHED_DIMENSIONS_SQL = f"""
SELECT r.result_id, r.race_id, r.driver_id, ra.race_name, ra.race_year, ra.race_timestamp,
       c.circuit_location, d.driver_name, d.number, d.nationality, co.constructor_name,
       r.grid, r.fastest_lap, r.finish_time AS time, r.points, r.position, {LOAD_TIME_SQL} AS ingestion_date, r.file_date
FROM ({CLEAN_RESULTS_BATCHES_SQL}) r
JOIN ({CURRENT_RACES_SQL}) ra USING (race_id)
JOIN ({CURRENT_CIRCUITS_SQL}) c ON ra.circuit_id = c.circuit_id
JOIN ({CURRENT_DRIVERS_SQL}) d USING (driver_id)
JOIN ({CURRENT_CONSTRUCTORS_SQL}) co USING (constructor_id)
QUALIFY row_number() OVER (PARTITION BY r.race_id, r.driver_id ORDER BY r.file_date DESC) = 1
"""

_STORED_FINISHES_SQL = f"""
SELECT d.driver_name, co.constructor_name, 11 - r.position AS score
FROM ({RESULTS_BATCH_OVERWRITE_SQL}) r
JOIN ({CURRENT_RACES_SQL}) ra USING (race_id) JOIN ({CURRENT_DRIVERS_SQL}) d USING (driver_id)
JOIN ({CURRENT_CONSTRUCTORS_SQL}) co USING (constructor_id)
WHERE r.position < 10
"""


def _leaderboard_sql(kind: str, name: str) -> str:
    return f"""
    SELECT '{kind}' AS kind, {name} AS name, count(*) AS total_races, CAST(sum(score) AS BIGINT) AS total_points,
           avg(score) AS avg_points, rank() OVER (ORDER BY avg(score) DESC) AS rank
    FROM ({_STORED_FINISHES_SQL}) GROUP BY {name} HAVING count(*) > 50
    """


LEADERBOARDS_AFTER_LOAD_SQL = f"{_leaderboard_sql('driver', 'driver_name')} UNION ALL {_leaderboard_sql('team', 'constructor_name')}"

WITHOUT_SECOND_DELIVERY_SQL = "WITH kept AS (SELECT * FROM results WHERE file_date <> (SELECT DISTINCT file_date FROM results ORDER BY file_date LIMIT 1 OFFSET 1)) " + (
    RESULTS_BATCH_UPSERT_SQL.replace("FROM results", "FROM kept")
)

# The state after each of the last three deliveries.
KEPT_VERSIONS_SQL = f"""
WITH deliveries AS (SELECT DISTINCT file_date FROM results WHERE file_date IS NOT NULL ORDER BY file_date DESC LIMIT 3)
SELECT file_date, count(*) AS row_count, sum(points) AS total_points FROM (
  SELECT d.file_date, c.points FROM deliveries d JOIN ({CLEAN_RESULTS_BATCHES_SQL}) c ON c.file_date <= d.file_date
  QUALIFY row_number() OVER (PARTITION BY d.file_date, c.result_id, c.race_id ORDER BY c.file_date DESC) = 1
) GROUP BY file_date
"""
