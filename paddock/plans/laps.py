"""Lap, pit stop and qualifying analytics over the current feeds.

Inputs are processed tables (:mod:`paddock.plans.ingest`). Times that the
feeds send as text are read with :mod:`paddock.functions.columns`: lap and
stop milliseconds as whole numbers, qualifying laps as ``m:ss.mmm`` clocks.
Every per-race grouping is keyed by race (and driver), so work spreads over
races and no single busy driver concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import lap_clock_ms, whole_number
from ..operators.ranking import rank_in_group
from ..operators.sketches import heavy_hitters, quantiles
from ..operators.relational import join_dimension
from .ingest import (
    CURRENT_LAP_TIMES_SQL,
    CURRENT_PIT_STOPS_SQL,
    CURRENT_QUALIFYING_SQL,
    CURRENT_RACES_SQL,
    CURRENT_RESULTS_SQL,
)

RACE_DRIVER = ["race_id", "driver_id"]


def timed_laps(laps: DataFrame) -> DataFrame:
    return laps.withColumn("lap_ms", whole_number("milliseconds"))


def timed_stops(stops: DataFrame) -> DataFrame:
    return stops.withColumn("stop_ms", whole_number("milliseconds"))


def fastest_laps(laps: DataFrame) -> DataFrame:
    """The fastest timed lap of every race, one row per lap attaining it."""
    t = timed_laps(laps).where(F.col("lap_ms").isNotNull())
    best = F.min("lap_ms").over(Window.partitionBy("race_id"))
    return (
        t.withColumn("best_ms", best)
        .where(F.col("lap_ms") == F.col("best_ms"))
        .select("race_id", "driver_id", "lap", "best_ms", "lap_time")
    )


def race_gaps(laps: DataFrame) -> DataFrame:
    """For every car and lap, the race time so far and the gap to the leader
    at that lap. Both are null from the first lap on that is missing or has no time."""
    t = timed_laps(laps).where("lap >= 1")
    so_far = Window.partitionBy(*RACE_DRIVER).orderBy("lap")
    # Laps are unique, so all are there if as many are timed as the lap's number says.
    elapsed = F.when(F.count("lap_ms").over(so_far) == F.col("lap"), F.sum("lap_ms").over(so_far))
    timed = t.select(*RACE_DRIVER, "lap", elapsed.alias("elapsed_ms"))
    leader = F.min("elapsed_ms").over(Window.partitionBy("race_id", "lap"))
    return timed.select(*RACE_DRIVER, "lap", "elapsed_ms", (F.col("elapsed_ms") - leader).alias("gap_ms"))


def lap_time_stats(laps: DataFrame) -> DataFrame:
    """Per race and driver: laps, timed laps, best, mean, exact median and
    sample standard deviation of lap times."""
    return timed_laps(laps).groupBy(*RACE_DRIVER).agg(
        F.count(F.lit(1)).alias("laps"),
        F.count("lap_ms").alias("timed_laps"),
        F.min("lap_ms").alias("best_ms"),
        F.avg("lap_ms").alias("mean_ms"),
        F.percentile(F.col("lap_ms"), F.lit(0.5)).alias("median_ms"),
        F.stddev_samp("lap_ms").alias("stddev_ms"),
    )


def laps_led(laps: DataFrame) -> DataFrame:
    """Laps completed in first place per race and driver."""
    return (
        laps.where(F.col("position") == 1)
        .groupBy(*RACE_DRIVER)
        .agg(F.count(F.lit(1)).alias("laps_led"))
    )


def position_changes(laps: DataFrame) -> DataFrame:
    """Places gained and lost between consecutive laps (l-1, l) that both
    exist with a known position."""
    w = Window.partitionBy(*RACE_DRIVER).orderBy("lap")
    pairs = (
        laps.select("race_id", "driver_id", "lap", "position")
        .withColumn("prev_lap", F.lag("lap").over(w))
        .withColumn("prev_pos", F.lag("position").over(w))
        .where(
            (F.col("prev_lap") == F.col("lap") - 1)
            & F.col("position").isNotNull()
            & F.col("prev_pos").isNotNull()
        )
        .withColumn("d", (F.col("prev_pos") - F.col("position")).cast("bigint"))
    )
    return pairs.groupBy(*RACE_DRIVER).agg(
        F.sum(F.greatest(F.col("d"), F.lit(0))).alias("places_gained"),
        F.sum(F.greatest(-F.col("d"), F.lit(0))).alias("places_lost"),
    )


def pit_stop_summary(stops: DataFrame) -> DataFrame:
    """Per race and driver: stops, total and quickest stop time."""
    return timed_stops(stops).groupBy(*RACE_DRIVER).agg(
        F.count(F.lit(1)).alias("stops"),
        F.sum("stop_ms").alias("total_ms"),
        F.min("stop_ms").alias("fastest_ms"),
    )


def team_pit_stop_ranking(stops: DataFrame, results: DataFrame, races: DataFrame) -> DataFrame:
    """Teams ranked within each season by their median stop time. A stop
    takes its team from the current result of its race and driver."""
    s = timed_stops(stops).select("race_id", "driver_id", "stop_ms")
    teams = results.where(F.col("driver_id").isNotNull()).select("race_id", "driver_id", "constructor_id")
    s = s.join(teams, RACE_DRIVER, "inner").where(F.col("constructor_id").isNotNull())
    s = join_dimension(s, races.select("race_id", "race_year"), "race_id").where(F.col("race_year").isNotNull())
    agg = s.groupBy("race_year", "constructor_id").agg(
        F.count("stop_ms").alias("stops"),
        F.percentile(F.col("stop_ms"), F.lit(0.5)).alias("median_ms"),
    )
    return rank_in_group(agg, ["race_year"], ["median_ms"], descending=False)


def stint_summary(laps: DataFrame, stops: DataFrame) -> DataFrame:
    """Split each driver's race at its pit laps: lap l is in stint 1 + the
    number of distinct pit laps before l, so a pit lap ends its stint."""
    lap_rows = timed_laps(laps).select(*RACE_DRIVER, "lap", "lap_ms", F.lit(0).alias("is_pit"))
    pit_rows = (
        stops.where(F.col("lap").isNotNull())
        .select(*RACE_DRIVER, "lap")
        .distinct()
        .select(*RACE_DRIVER, "lap", F.lit(None).cast("bigint").alias("lap_ms"), F.lit(1).alias("is_pit"))
    )
    w = (
        Window.partitionBy(*RACE_DRIVER)
        .orderBy(F.col("lap").asc(), F.col("is_pit").asc())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    marked = lap_rows.unionByName(pit_rows).withColumn("pits_before", F.sum("is_pit").over(w))
    return (
        marked.where(F.col("is_pit") == 0)
        .withColumn("stint", (F.col("pits_before") + 1).cast("int"))
        .groupBy(*RACE_DRIVER, "stint")
        .agg(
            F.min("lap").alias("first_lap"),
            F.max("lap").alias("last_lap"),
            F.count(F.lit(1)).alias("laps"),
            F.avg("lap_ms").alias("mean_ms"),
        )
    )


def slow_pit_stops(stops: DataFrame, factor: float = 3.0) -> DataFrame:
    """Stops slower than ``factor`` times the race's median stop."""
    t = timed_stops(stops)
    median = F.percentile(F.col("stop_ms"), F.lit(0.5)).over(Window.partitionBy("race_id"))
    return (
        t.withColumn("median_ms", median)
        .where(F.col("stop_ms") > F.lit(factor) * F.col("median_ms"))
        .select("race_id", "driver_id", "stop", "stop_ms", "median_ms")
    )


def best_qualifying_times(qualifying: DataFrame) -> DataFrame:
    """Best of the three session laps of each qualifying entry."""
    q1, q2, q3 = lap_clock_ms("q1"), lap_clock_ms("q2"), lap_clock_ms("q3")
    present = sum((q.isNotNull().cast("int") for q in (q1, q2, q3)), F.lit(0))
    return qualifying.select(
        "qualify_id", "race_id", "driver_id",
        F.least(q1, q2, q3).alias("best_ms"),
        present.cast("int").alias("sessions"),
    )


def qualifying_vs_race(qualifying: DataFrame, results: DataFrame) -> DataFrame:
    """Qualifying position, grid and finish of every driver in every race."""
    q = qualifying.select("qualify_id", "race_id", "driver_id", F.col("position").alias("qualifying_position"))
    r = results.select("result_id", "race_id", "driver_id", "grid", "position", "position_order")
    return q.join(r, RACE_DRIVER, "inner").select(
        "qualify_id", "result_id", "race_id", "driver_id", "qualifying_position", "grid", "position", "position_order"
    )


def results_lap_reconciliation(results: DataFrame, laps: DataFrame) -> DataFrame:
    """Current results whose claimed laps differ from the lap rows delivered
    for that race and driver (or whose laps are unknown)."""
    counts = laps.groupBy(*RACE_DRIVER).agg(F.count(F.lit(1)).alias("lap_rows"))
    r = results.select("result_id", "race_id", "driver_id", "laps")
    joined = r.join(counts, RACE_DRIVER, "left").withColumn("lap_rows", F.coalesce(F.col("lap_rows"), F.lit(0)).cast("bigint"))
    return joined.where(F.col("laps").isNull() | (F.col("laps") != F.col("lap_rows"))).select(
        "result_id", "race_id", "driver_id", "laps", "lap_rows"
    )


def late_delivery_report(raw_results: DataFrame, raw_laps: DataFrame) -> DataFrame:
    """Races whose first lap delivery came after their first results
    delivery, with the delay in days."""
    r = raw_results.where(F.col("race_id").isNotNull()).groupBy("race_id").agg(F.min("file_date").alias("results_date"))
    lp = raw_laps.where(F.col("race_id").isNotNull()).groupBy("race_id").agg(F.min("file_date").alias("laps_date"))
    return (
        r.join(lp, "race_id", "inner")
        .where(F.col("laps_date") > F.col("results_date"))
        .withColumn("days_late", F.datediff(F.to_date("laps_date"), F.to_date("results_date")).cast("int"))
    )


def latest_race_loaded(qualifying: DataFrame) -> DataFrame:
    """The highest race id in the processed qualifying table."""
    return qualifying.agg(F.max("race_id").alias("max_race_id"))


# Reference SQL (DuckDB dialect, over the delivered feeds registered as views
# under their feed names). The tests run these next to the Spark jobs.

LAP_TABLES_SQL = f"""
WITH cur_laps AS (
  SELECT *, CASE WHEN regexp_full_match(milliseconds, '[0-9]+') THEN TRY_CAST(milliseconds AS BIGINT) END AS lap_ms
  FROM ({CURRENT_LAP_TIMES_SQL})
),
cur_stops AS (
  SELECT *, CASE WHEN regexp_full_match(milliseconds, '[0-9]+') THEN TRY_CAST(milliseconds AS BIGINT) END AS stop_ms
  FROM ({CURRENT_PIT_STOPS_SQL})
),
cur_results AS ({CURRENT_RESULTS_SQL}),
cur_races AS ({CURRENT_RACES_SQL}),
cur_qualifying AS ({CURRENT_QUALIFYING_SQL})
"""

FASTEST_LAPS_SQL = LAP_TABLES_SQL + """
SELECT race_id, driver_id, lap, lap_ms AS best_ms, lap_time FROM cur_laps
WHERE lap_ms IS NOT NULL
QUALIFY lap_ms = min(lap_ms) OVER (PARTITION BY race_id)
"""

LAP_TIME_STATS_SQL = LAP_TABLES_SQL + """
SELECT race_id, driver_id, count(*) AS laps, count(lap_ms) AS timed_laps, min(lap_ms) AS best_ms,
       avg(lap_ms) AS mean_ms, median(lap_ms::DOUBLE) AS median_ms, stddev_samp(lap_ms) AS stddev_ms
FROM cur_laps GROUP BY race_id, driver_id
"""

LAPS_LED_SQL = LAP_TABLES_SQL + """
SELECT race_id, driver_id, count(*) AS laps_led FROM cur_laps WHERE position = 1 GROUP BY race_id, driver_id
"""

POSITION_CHANGES_SQL = LAP_TABLES_SQL + """
SELECT a.race_id, a.driver_id,
       sum(greatest(b.position - a.position, 0)) AS places_gained,
       sum(greatest(a.position - b.position, 0)) AS places_lost
FROM cur_laps a JOIN cur_laps b
  ON a.race_id = b.race_id AND a.driver_id = b.driver_id AND b.lap = a.lap - 1
WHERE a.position IS NOT NULL AND b.position IS NOT NULL
GROUP BY a.race_id, a.driver_id
"""

PIT_STOP_SUMMARY_SQL = LAP_TABLES_SQL + """
SELECT race_id, driver_id, count(*) AS stops, sum(stop_ms) AS total_ms, min(stop_ms) AS fastest_ms
FROM cur_stops GROUP BY race_id, driver_id
"""

TEAM_PIT_STOP_RANKING_SQL = LAP_TABLES_SQL + """
, s AS (
  SELECT ra.race_year, r.constructor_id, st.stop_ms
  FROM cur_stops st
  JOIN cur_results r ON st.race_id = r.race_id AND st.driver_id = r.driver_id
  JOIN cur_races ra ON st.race_id = ra.race_id
  WHERE r.constructor_id IS NOT NULL AND ra.race_year IS NOT NULL
)
SELECT race_year, constructor_id, count(stop_ms) AS stops, median(stop_ms::DOUBLE) AS median_ms,
       rank() OVER (PARTITION BY race_year ORDER BY median(stop_ms::DOUBLE) ASC NULLS LAST) AS rank
FROM s GROUP BY race_year, constructor_id
"""

STINT_SUMMARY_SQL = LAP_TABLES_SQL + """
, pits AS (SELECT DISTINCT race_id, driver_id, lap FROM cur_stops WHERE lap IS NOT NULL),
staged AS (
  SELECT l.race_id, l.driver_id, l.lap, l.lap_ms,
         CAST(1 + (SELECT count(*) FROM pits p WHERE p.race_id = l.race_id AND p.driver_id = l.driver_id
                   AND p.lap < l.lap) AS INTEGER) AS stint
  FROM cur_laps l
)
SELECT race_id, driver_id, stint, min(lap) AS first_lap, max(lap) AS last_lap, count(*) AS laps,
       avg(lap_ms) AS mean_ms
FROM staged GROUP BY race_id, driver_id, stint
"""

SLOW_PIT_STOPS_SQL = LAP_TABLES_SQL + """
SELECT race_id, driver_id, stop, stop_ms, median_ms FROM (
  SELECT *, median(stop_ms::DOUBLE) OVER (PARTITION BY race_id) AS median_ms FROM cur_stops
) WHERE stop_ms > 3 * median_ms
"""

BEST_QUALIFYING_TIMES_SQL = LAP_TABLES_SQL + """
, parsed AS (
  SELECT qualify_id, race_id, driver_id,
    CASE WHEN regexp_full_match(q1, '[0-9]+:[0-9]{2}[.][0-9]{3}')
      THEN CAST(split_part(q1, ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(q1, ':', 2), 1, 2) AS BIGINT) * 1000
           + CAST(substr(split_part(q1, ':', 2), 4, 3) AS BIGINT) END AS t1,
    CASE WHEN regexp_full_match(q2, '[0-9]+:[0-9]{2}[.][0-9]{3}')
      THEN CAST(split_part(q2, ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(q2, ':', 2), 1, 2) AS BIGINT) * 1000
           + CAST(substr(split_part(q2, ':', 2), 4, 3) AS BIGINT) END AS t2,
    CASE WHEN regexp_full_match(q3, '[0-9]+:[0-9]{2}[.][0-9]{3}')
      THEN CAST(split_part(q3, ':', 1) AS BIGINT) * 60000 + CAST(substr(split_part(q3, ':', 2), 1, 2) AS BIGINT) * 1000
           + CAST(substr(split_part(q3, ':', 2), 4, 3) AS BIGINT) END AS t3
  FROM cur_qualifying
)
SELECT qualify_id, race_id, driver_id, least(t1, t2, t3) AS best_ms,
       CAST((t1 IS NOT NULL)::INT + (t2 IS NOT NULL)::INT + (t3 IS NOT NULL)::INT AS INTEGER) AS sessions
FROM parsed
"""

QUALIFYING_VS_RACE_SQL = LAP_TABLES_SQL + """
SELECT q.qualify_id, r.result_id, q.race_id, q.driver_id, q.position AS qualifying_position,
       r.grid, r.position, r.position_order
FROM cur_qualifying q JOIN cur_results r ON q.race_id = r.race_id AND q.driver_id = r.driver_id
"""

RESULTS_LAP_RECONCILIATION_SQL = LAP_TABLES_SQL + """
, counts AS (SELECT race_id, driver_id, count(*) AS lap_rows FROM cur_laps GROUP BY race_id, driver_id)
SELECT r.result_id, r.race_id, r.driver_id, r.laps, coalesce(c.lap_rows, 0) AS lap_rows
FROM cur_results r LEFT JOIN counts c ON r.race_id = c.race_id AND r.driver_id = c.driver_id
WHERE r.laps IS NULL OR r.laps <> coalesce(c.lap_rows, 0)
"""

LATE_DELIVERY_REPORT_SQL = """
WITH r AS (SELECT race_id, min(file_date) AS results_date FROM results WHERE race_id IS NOT NULL GROUP BY race_id),
l AS (SELECT race_id, min(file_date) AS laps_date FROM lap_times WHERE race_id IS NOT NULL GROUP BY race_id)
SELECT r.race_id, results_date, laps_date,
       CAST(date_diff('day', CAST(results_date AS DATE), CAST(laps_date AS DATE)) AS INTEGER) AS days_late
FROM r JOIN l ON r.race_id = l.race_id WHERE laps_date > results_date
"""

LATEST_RACE_LOADED_SQL = LAP_TABLES_SQL + "SELECT max(race_id) AS max_race_id FROM cur_qualifying"


def lap_time_quantiles(laps: DataFrame, races: DataFrame) -> DataFrame:
    """Approximate 5th, 50th and 95th percentile lap time at each circuit,
    with the exact number of timed laps."""
    t = timed_laps(laps).select("race_id", "lap_ms")
    t = join_dimension(t, races.select("race_id", "circuit_id"), "race_id")
    q = quantiles(t, ["circuit_id"], "lap_ms", {"p05": 0.05, "p50": 0.5, "p95": 0.95})
    return q.select("circuit_id", F.col("n").alias("laps"), "p05", "p50", "p95")


def frequent_lap_drivers(laps: DataFrame, share: float = 0.01) -> DataFrame:
    """Drivers holding at least ``share`` of all lap rows, with their counts."""
    return heavy_hitters(laps, "driver_id", share, "laps_est")


LAP_TIME_QUANTILE_COUNTS_SQL = LAP_TABLES_SQL + """
SELECT ra.circuit_id, count(*) AS laps,
       quantile_disc(l.lap_ms, 0.05) AS p05, quantile_disc(l.lap_ms, 0.5) AS p50, quantile_disc(l.lap_ms, 0.95) AS p95
FROM cur_laps l JOIN cur_races ra ON l.race_id = ra.race_id
WHERE l.lap_ms IS NOT NULL GROUP BY ra.circuit_id
"""

FREQUENT_LAP_DRIVERS_SQL = LAP_TABLES_SQL + """
SELECT driver_id, count(*) AS laps_est FROM cur_laps GROUP BY driver_id
HAVING count(*) >= 0.01 * (SELECT count(*) FROM cur_laps)
"""

RACE_GAPS_SQL = f"""
WITH laps AS (
  SELECT race_id, driver_id, lap, CASE WHEN regexp_full_match(milliseconds, '[0-9]+') THEN CAST(milliseconds AS BIGINT) END AS lap_ms
  FROM ({CURRENT_LAP_TIMES_SQL}) WHERE lap >= 1
),
elapsed AS (
  SELECT race_id, driver_id, lap,
         CASE WHEN count(lap_ms) OVER so_far = lap THEN CAST(sum(lap_ms) OVER so_far AS BIGINT) END AS elapsed_ms
  FROM laps WINDOW so_far AS (PARTITION BY race_id, driver_id ORDER BY lap)
),
leader AS (SELECT race_id, lap, min(elapsed_ms) AS best FROM elapsed GROUP BY race_id, lap)
SELECT e.race_id, e.driver_id, e.lap, e.elapsed_ms, e.elapsed_ms - l.best AS gap_ms
FROM elapsed e JOIN leader l USING (race_id, lap)
"""
