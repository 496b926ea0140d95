"""Presentation tables: wide race results, season standings, leaderboards
and the season, circuit and driver reports built on them.

Every function is a pure DataFrame transformation. Inputs are processed
tables as :mod:`paddock.plans.ingest` produces them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import load_stamp, position_score
from ..operators.ranking import rank_global, rank_in_group, top_ranks
from ..operators.relational import join_dimension
from ..operators.sketches import distinct_estimate
from .ingest import (
    CURRENT_CIRCUITS_SQL,
    CURRENT_CONSTRUCTORS_SQL,
    CURRENT_DRIVERS_SQL,
    CURRENT_RACES_SQL,
    CURRENT_RESULTS_SQL,
    LOAD_TIME_SQL,
)

WIDE_COLUMNS = [
    "result_id",
    "race_id",
    "driver_id",
    "race_name",
    "race_year",
    "race_timestamp",
    "circuit_location",
    "driver_name",
    "number",
    "nationality",
    "constructor_name",
    "grid",
    "fastest_lap",
    "time",
    "points",
    "position",
    "ingestion_date",
]


def wide_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Each result joined with its race, the race's circuit, its driver and
    its team (inner joins: a null or unknown id drops the result). Carries
    ``circuit_id`` and ``constructor_id`` besides the wide columns."""
    r = results.select(
        "result_id", "race_id", "driver_id", "constructor_id", "grid", "fastest_lap",
        F.col("finish_time").alias("time"), "points", "position", "file_date",
    )
    ra = races.select("race_id", "race_name", "race_year", "race_timestamp", "circuit_id")
    ci = circuits.select("circuit_id", "circuit_location")
    dr = drivers.select("driver_id", "driver_name", "number", "nationality")
    co = constructors.select("constructor_id", "constructor_name")
    wide = join_dimension(r, ra, "race_id")
    wide = join_dimension(wide, ci, "circuit_id")
    wide = join_dimension(wide, dr, "driver_id")
    return join_dimension(wide, co, "constructor_id")


def race_results(results: DataFrame, races: DataFrame, circuits: DataFrame, drivers: DataFrame, constructors: DataFrame, load_time=None) -> DataFrame:
    """The wide race results table, one row per joined current result."""
    wide = wide_results(results, races, circuits, drivers, constructors)
    return wide.withColumn("ingestion_date", load_stamp(load_time)).select(*WIDE_COLUMNS)


def _points_and_wins() -> list:
    return [
        F.sum("points").alias("total_points"),
        F.count_if(F.col("position") == 1).alias("wins"),
    ]


def standings(wide: DataFrame, group: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Total points and wins per group, ranked within the season by points,
    then wins (both descending, null points last). ``group`` must contain
    ``race_year``; ``by`` adds grouping columns that also split the ranking
    (several standings computed side by side)."""
    agg = wide.groupBy(*by, *group).agg(*_points_and_wins())
    return rank_in_group(agg, [*by, "race_year"], ["total_points", "wins"]).select(
        *by, *group, "total_points", "wins", "rank"
    )


DRIVER_STANDINGS_GROUP = ["driver_name", "race_year", "nationality", "constructor_name"]
TEAM_STANDINGS_GROUP = ["constructor_name", "race_year"]
SUMMARY_KEY = ["driver_name", "race_year"]


def driver_standings(wide: DataFrame) -> DataFrame:
    """Per driver name, season, nationality and team; namesakes merge and a
    driver who changed team has one row per team."""
    return standings(wide, DRIVER_STANDINGS_GROUP)


def driver_standings_by_batch(wide: DataFrame) -> DataFrame:
    """Driver standings grouped also by delivery date, ranked across the
    whole season: per-delivery sums, as an incremental refresh that keeps
    the delivery in its grain produces them."""
    return standings(wide, DRIVER_STANDINGS_GROUP + ["file_date"])


def team_standings(wide: DataFrame) -> DataFrame:
    """Per team name and season; team ids sharing a name merge."""
    return standings(wide, TEAM_STANDINGS_GROUP)


def driver_season_summary(wide: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Per driver name and season: distinct race names, total points and the
    rank within the season by points alone."""
    agg = wide.groupBy(*by, *SUMMARY_KEY).agg(
        F.count_distinct("race_name").alias("total_races"),
        F.sum("points").alias("total_points"),
    )
    return rank_in_group(agg, [*by, "race_year"], ["total_points"]).select(
        *by, "driver_name", "race_year", "total_races", "total_points", "rank"
    )


def season_top_ranks(summary: DataFrame, bound: int = 5) -> DataFrame:
    """Summary rows ranked better than ``bound``, ties at the edge kept."""
    return top_ranks(summary, bound)


def calculated_results(results: DataFrame, drivers: DataFrame, constructors: DataFrame, races: DataFrame, below: int = 10, top: int = 11) -> DataFrame:
    """Finishes ranked better than ``below`` with the score ``top - position``.
    Circuits are not joined, so a race at an unknown circuit still counts."""
    r = results.where(F.col("position") < F.lit(below)).select(
        "result_id", "race_id", "driver_id", "constructor_id", "points", "position"
    )
    joined = join_dimension(r, drivers.select("driver_id", "driver_name"), "driver_id")
    joined = join_dimension(joined, constructors.select("constructor_id", "constructor_name"), "constructor_id")
    joined = join_dimension(joined, races.select("race_id", "race_year", "race_name"), "race_id")
    return joined.select(
        "result_id", "race_year", "race_name", "driver_name", "constructor_name", "points", "position",
        position_score("position", top).alias("calculate_points"),
    )


def dominance(calculated: DataFrame, name: str, threshold: int = 50) -> DataFrame:
    """All-time leaderboard per ``name`` over scored finishes: finishes, total
    and mean score, kept when finishes exceed ``threshold``, ranked by the
    mean and sorted by rank."""
    agg = (
        calculated.groupBy(name)
        .agg(
            F.count(F.lit(1)).alias("total_races"),
            F.sum("calculate_points").cast("bigint").alias("total_points"),
            F.avg("calculate_points").alias("avg_points"),
        )
        .where(F.col("total_races") > F.lit(threshold))
    )
    ranked = rank_global(agg, "avg_points", width=0.125)
    return ranked.orderBy(F.col("rank"), F.col(name).asc_nulls_last()).select(
        name, "total_races", "total_points", "avg_points", "rank"
    )


def dominant_drivers(calculated: DataFrame, threshold: int = 50) -> DataFrame:
    return dominance(calculated, "driver_name", threshold)


def dominant_teams(calculated: DataFrame, threshold: int = 50) -> DataFrame:
    return dominance(calculated, "constructor_name", threshold)


def race_winners(wide: DataFrame) -> DataFrame:
    """Every wide row with position 1; a race with several lists each."""
    return wide.where(F.col("position") == 1).select(
        "result_id", "race_id", "race_year", "race_name", "circuit_location",
        "driver_name", "constructor_name", "points",
    )


def season_champions(driver_table: DataFrame, team_table: DataFrame) -> DataFrame:
    """Rows ranked first in the driver and team standings of each season."""
    d = driver_table.where(F.col("rank") == 1).select(
        "race_year", F.lit("driver").alias("kind"), F.col("driver_name").alias("name"), "total_points", "wins"
    )
    t = team_table.where(F.col("rank") == 1).select(
        "race_year", F.lit("team").alias("kind"), F.col("constructor_name").alias("name"), "total_points", "wins"
    )
    return d.unionByName(t)


def championship_progression(wide: DataFrame) -> DataFrame:
    """Running points of every driver name through each season. Races are
    ordered by start time (null last), then id; rows of one driver in one
    race share the running total."""
    w = (
        Window.partitionBy("race_year", "driver_name")
        .orderBy(F.col("race_timestamp").asc_nulls_last(), F.col("race_id").asc())
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return wide.select(
        "result_id", "race_year", "race_id", "driver_name", "points",
        F.sum(F.coalesce(F.col("points"), F.lit(0.0))).over(w).alias("cumulative_points"),
    )


def grid_position_gains(wide: DataFrame) -> DataFrame:
    """Places gained from grid to finish per driver and season, over starts
    from the grid (not the pit lane) with a classified finish."""
    starts = wide.where((F.col("grid") > 0) & F.col("position").isNotNull())
    return (
        starts.withColumn("gain", (F.col("grid") - F.col("position")).cast("bigint"))
        .groupBy("driver_id", "race_year")
        .agg(F.count(F.lit(1)).alias("starts"), F.sum("gain").alias("total_gain"))
        .withColumn("avg_gain", F.col("total_gain") / F.col("starts"))
    )


def podium_counts(wide: DataFrame) -> DataFrame:
    """All-time firsts, seconds and thirds per driver."""
    podium = wide.where(F.col("position").isin(1, 2, 3))
    return (
        podium.groupBy("driver_id", "driver_name")
        .agg(
            F.count_if(F.col("position") == 1).alias("firsts"),
            F.count_if(F.col("position") == 2).alias("seconds"),
            F.count_if(F.col("position") == 3).alias("thirds"),
        )
        .withColumn("podiums", F.col("firsts") + F.col("seconds") + F.col("thirds"))
    )


def driver_career_summary(wide: DataFrame) -> DataFrame:
    """One line per driver: first and last season, seasons, starts, wins and
    points over the whole career."""
    return wide.groupBy("driver_id", "driver_name").agg(
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.count_distinct("race_year").alias("seasons"),
        F.count_distinct("race_id").alias("starts"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.sum("points").alias("points"),
    )


def circuit_history(races: DataFrame, circuits: DataFrame, wide: DataFrame) -> DataFrame:
    """Per circuit: races held, first and last season, and the driver with
    the most wins there (ties to the smaller id)."""
    held = join_dimension(
        races.select("race_id", "race_year", "circuit_id"),
        circuits.select("circuit_id", "circuit_name"),
        "circuit_id",
    )
    per_circuit = held.groupBy("circuit_id", "circuit_name").agg(
        F.count_distinct("race_id").alias("races"),
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
    )
    wins = (
        wide.where(F.col("position") == 1)
        .groupBy("circuit_id", "driver_id")
        .agg(F.count(F.lit(1)).alias("wins"))
        .groupBy("circuit_id")
        .agg(F.max(F.struct(F.col("wins"), (-F.col("driver_id")).alias("neg_id"))).alias("best"))
        .select(
            "circuit_id",
            (-F.col("best.neg_id")).alias("top_winner_id"),
            F.col("best.wins").alias("top_wins"),
        )
    )
    return (
        per_circuit.join(wins, "circuit_id", "left")
        .withColumn("top_wins", F.coalesce(F.col("top_wins"), F.lit(0)).cast("bigint"))
        .select("circuit_id", "circuit_name", "races", "first_season", "last_season", "top_winner_id", "top_wins")
    )


def season_calendar(races: DataFrame) -> DataFrame:
    """Per season: races, distinct circuits, first and last race date."""
    return races.groupBy("race_year").agg(
        F.count_distinct("race_id").alias("races"),
        F.count_distinct("circuit_id").alias("circuits"),
        F.min("race_date").alias("first_date"),
        F.max("race_date").alias("last_date"),
    )


def retirement_rates(wide: DataFrame) -> DataFrame:
    """Per team name and season, the share of entries not classified."""
    return (
        wide.groupBy("constructor_name", "race_year")
        .agg(
            F.count(F.lit(1)).alias("entries"),
            F.count_if(F.col("position").isNull()).alias("retirements"),
        )
        .withColumn("rate", F.col("retirements") / F.col("entries"))
    )


def points_by_nationality(wide: DataFrame) -> DataFrame:
    """Per season and driver nationality: points, drivers and scorers."""
    return wide.groupBy("race_year", "nationality").agg(
        F.sum("points").alias("total_points"),
        F.count_distinct("driver_id").alias("drivers"),
        F.count_distinct(F.when(F.col("points") > 0, F.col("driver_id"))).alias("scorers"),
    )


# Reference SQL (DuckDB dialect, over the delivered feeds registered as views
# under their feed names). The tests run these next to the Spark jobs.

CURRENT_TABLES_SQL = f"""
WITH cur_results AS ({CURRENT_RESULTS_SQL}),
cur_races AS ({CURRENT_RACES_SQL}),
cur_drivers AS ({CURRENT_DRIVERS_SQL}),
cur_circuits AS ({CURRENT_CIRCUITS_SQL}),
cur_constructors AS ({CURRENT_CONSTRUCTORS_SQL}),
wide AS (
  SELECT r.result_id, r.race_id, r.driver_id, ra.race_name, ra.race_year, ra.race_timestamp,
         c.circuit_location, d.driver_name, d.number, d.nationality, co.constructor_name,
         r.grid, r.fastest_lap, r.finish_time AS time, r.points, r.position,
         {LOAD_TIME_SQL} AS ingestion_date, ra.circuit_id, r.constructor_id, r.file_date
  FROM cur_results r
  JOIN cur_races ra ON r.race_id = ra.race_id
  JOIN cur_circuits c ON ra.circuit_id = c.circuit_id
  JOIN cur_drivers d ON r.driver_id = d.driver_id
  JOIN cur_constructors co ON r.constructor_id = co.constructor_id
),
calculated AS (
  SELECT r.result_id, ra.race_year, ra.race_name, d.driver_name, co.constructor_name, r.points, r.position,
         CAST(11 - r.position AS INTEGER) AS calculate_points
  FROM cur_results r
  JOIN cur_drivers d ON r.driver_id = d.driver_id
  JOIN cur_constructors co ON r.constructor_id = co.constructor_id
  JOIN cur_races ra ON r.race_id = ra.race_id
  WHERE r.position < 10
)
"""

RACE_RESULTS_SQL = CURRENT_TABLES_SQL + f"SELECT {', '.join(WIDE_COLUMNS)} FROM wide"

DRIVER_SEASON_SUMMARY_SQL = CURRENT_TABLES_SQL + """
SELECT driver_name, race_year, count(DISTINCT race_name) AS total_races, sum(points) AS total_points,
       rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST) AS rank
FROM wide GROUP BY driver_name, race_year
"""

DRIVER_STANDINGS_SQL = CURRENT_TABLES_SQL + """
SELECT driver_name, race_year, nationality, constructor_name, sum(points) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                    count(*) FILTER (WHERE position = 1) DESC) AS rank
FROM wide GROUP BY driver_name, race_year, nationality, constructor_name
"""

TEAM_STANDINGS_SQL = CURRENT_TABLES_SQL + """
SELECT constructor_name, race_year, sum(points) AS total_points,
       count(*) FILTER (WHERE position = 1) AS wins,
       rank() OVER (PARTITION BY race_year ORDER BY sum(points) DESC NULLS LAST,
                    count(*) FILTER (WHERE position = 1) DESC) AS rank
FROM wide GROUP BY constructor_name, race_year
"""

CALCULATED_RESULTS_SQL = CURRENT_TABLES_SQL + "SELECT * FROM calculated"

DOMINANT_DRIVERS_SQL = CURRENT_TABLES_SQL + """
SELECT driver_name, count(*) AS total_races, sum(calculate_points) AS total_points,
       avg(calculate_points) AS avg_points, rank() OVER (ORDER BY avg(calculate_points) DESC) AS rank
FROM calculated GROUP BY driver_name HAVING count(*) > 50 ORDER BY rank
"""

DOMINANT_TEAMS_SQL = CURRENT_TABLES_SQL + """
SELECT constructor_name, count(*) AS total_races, sum(calculate_points) AS total_points,
       avg(calculate_points) AS avg_points, rank() OVER (ORDER BY avg(calculate_points) DESC) AS rank
FROM calculated GROUP BY constructor_name HAVING count(*) > 50 ORDER BY rank
"""

SEASON_TOP_RANKS_SQL = f"SELECT * FROM ({DRIVER_SEASON_SUMMARY_SQL}) WHERE rank < 5"

RACE_WINNERS_SQL = CURRENT_TABLES_SQL + """
SELECT result_id, race_id, race_year, race_name, circuit_location, driver_name, constructor_name, points
FROM wide WHERE position = 1
"""

SEASON_CHAMPIONS_SQL = f"""
SELECT race_year, 'driver' AS kind, driver_name AS name, total_points, wins FROM ({DRIVER_STANDINGS_SQL}) WHERE rank = 1
UNION ALL
SELECT race_year, 'team' AS kind, constructor_name AS name, total_points, wins FROM ({TEAM_STANDINGS_SQL}) WHERE rank = 1
"""

CHAMPIONSHIP_PROGRESSION_SQL = CURRENT_TABLES_SQL + """
SELECT result_id, race_year, race_id, driver_name, points,
       sum(coalesce(points, 0)) OVER (PARTITION BY race_year, driver_name
            ORDER BY race_timestamp ASC NULLS LAST, race_id
            RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_points
FROM wide
"""

GRID_POSITION_GAINS_SQL = CURRENT_TABLES_SQL + """
SELECT driver_id, race_year, count(*) AS starts, sum(grid - position) AS total_gain,
       sum(grid - position) / count(*) AS avg_gain
FROM wide WHERE grid > 0 AND position IS NOT NULL GROUP BY driver_id, race_year
"""

PODIUM_COUNTS_SQL = CURRENT_TABLES_SQL + """
SELECT driver_id, driver_name,
       count(*) FILTER (WHERE position = 1) AS firsts,
       count(*) FILTER (WHERE position = 2) AS seconds,
       count(*) FILTER (WHERE position = 3) AS thirds,
       count(*) AS podiums
FROM wide WHERE position IN (1, 2, 3) GROUP BY driver_id, driver_name
"""

DRIVER_CAREER_SUMMARY_SQL = CURRENT_TABLES_SQL + """
SELECT driver_id, driver_name, min(race_year) AS first_season, max(race_year) AS last_season,
       count(DISTINCT race_year) AS seasons, count(DISTINCT race_id) AS starts,
       count(*) FILTER (WHERE position = 1) AS wins, sum(points) AS points
FROM wide GROUP BY driver_id, driver_name
"""

CIRCUIT_HISTORY_SQL = CURRENT_TABLES_SQL + """
, held AS (
  SELECT c.circuit_id, c.circuit_name, count(DISTINCT ra.race_id) AS races,
         min(ra.race_year) AS first_season, max(ra.race_year) AS last_season
  FROM cur_races ra JOIN circuits c ON ra.circuit_id = c.circuit_id
  GROUP BY c.circuit_id, c.circuit_name
), wins AS (
  SELECT circuit_id, driver_id, count(*) AS wins FROM wide WHERE position = 1 GROUP BY circuit_id, driver_id
), best AS (
  SELECT circuit_id, driver_id AS top_winner_id, wins AS top_wins FROM wins
  QUALIFY row_number() OVER (PARTITION BY circuit_id ORDER BY wins DESC, driver_id ASC) = 1
)
SELECT h.circuit_id, h.circuit_name, h.races, h.first_season, h.last_season, b.top_winner_id,
       coalesce(b.top_wins, 0) AS top_wins
FROM held h LEFT JOIN best b ON h.circuit_id = b.circuit_id
"""

SEASON_CALENDAR_SQL = CURRENT_TABLES_SQL + """
SELECT race_year, count(DISTINCT race_id) AS races, count(DISTINCT circuit_id) AS circuits,
       min(race_date) AS first_date, max(race_date) AS last_date
FROM cur_races GROUP BY race_year
"""

RETIREMENT_RATES_SQL = CURRENT_TABLES_SQL + """
SELECT constructor_name, race_year, count(*) AS entries, count(*) FILTER (WHERE position IS NULL) AS retirements,
       (count(*) FILTER (WHERE position IS NULL)) / count(*) AS rate
FROM wide GROUP BY constructor_name, race_year
"""

POINTS_BY_NATIONALITY_SQL = CURRENT_TABLES_SQL + """
SELECT race_year, nationality, sum(points) AS total_points, count(DISTINCT driver_id) AS drivers,
       count(DISTINCT driver_id) FILTER (WHERE points > 0) AS scorers
FROM wide GROUP BY race_year, nationality
"""

DRIVER_SUMMARY_LOOKUP_SQL = f"""
SELECT * FROM ({DRIVER_SEASON_SUMMARY_SQL})
WHERE driver_name = ({CURRENT_TABLES_SQL} SELECT driver_name FROM cur_drivers WHERE driver_name IS NOT NULL ORDER BY driver_id LIMIT 1)
"""


def approx_distinct_drivers(wide: DataFrame) -> DataFrame:
    """Per season, sketch estimates of distinct drivers and races."""
    return distinct_estimate(wide, ["race_year"], {"drivers_est": "driver_id", "races_est": "race_id"})


EXACT_DISTINCT_DRIVERS_SQL = CURRENT_TABLES_SQL + """
SELECT race_year, count(DISTINCT driver_id) AS drivers_est, count(DISTINCT race_id) AS races_est
FROM wide GROUP BY race_year
"""


def constructor_career_summary(wide: DataFrame) -> DataFrame:
    """One line per team name over all seasons: seasons raced, entries,
    wins, points and titles (seasons ranked first in the team standings)."""
    titles = (
        team_standings(wide).where(F.col("rank") == 1)
        .groupBy("constructor_name").agg(F.count(F.lit(1)).alias("titles"))
    )
    career = wide.groupBy("constructor_name").agg(
        F.min("race_year").alias("first_season"),
        F.max("race_year").alias("last_season"),
        F.count_distinct("race_year").alias("seasons"),
        F.count(F.lit(1)).alias("entries"),
        F.count_if(F.col("position") == 1).alias("wins"),
        F.sum("points").alias("points"),
    )
    joined = career.alias("c").join(
        titles.alias("t"), F.col("c.constructor_name").eqNullSafe(F.col("t.constructor_name")), "left"
    )
    return joined.select(
        F.col("c.constructor_name").alias("constructor_name"),
        "first_season", "last_season", "seasons", "entries", "wins", "points",
        F.coalesce(F.col("titles"), F.lit(0)).cast("bigint").alias("titles"),
    )


CONSTRUCTOR_CAREER_SUMMARY_SQL = f"""
WITH career AS ({CURRENT_TABLES_SQL}
  SELECT constructor_name, min(race_year) AS first_season, max(race_year) AS last_season,
         count(DISTINCT race_year) AS seasons, count(*) AS entries,
         count(*) FILTER (WHERE position = 1) AS wins, sum(points) AS points
  FROM wide GROUP BY constructor_name),
titles AS (SELECT constructor_name, count(*) AS titles FROM ({TEAM_STANDINGS_SQL}) WHERE rank = 1 GROUP BY constructor_name)
SELECT c.*, coalesce(t.titles, 0) AS titles
FROM career c LEFT JOIN titles t ON c.constructor_name IS NOT DISTINCT FROM t.constructor_name
"""
