"""Data-quality reports over deliveries and processed tables.

Rejections, repeats, orphans and malformed times are counted with grouped
aggregates and anti/left joins against distinct id sets, so every audit is
one or two shuffles however large the feeds grow.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MISSING_MARKERS, valid_clock_text, valid_date_text
from ..operators.dedup import latest_as_of, missing_any
from ..sources.feeds import FEEDS
from .ingest import CURRENT_RACES_SQL, CURRENT_RESULTS_SQL

QUARANTINE_FEEDS = ("races", "drivers", "results", "pit_stops", "lap_times", "qualifying")


def rejected_rows(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rows each feed's ingestion rejects for lacking key values, with their
    feed and delivery and the whole row as JSON (the quarantine table)."""
    parts = []
    for name in QUARANTINE_FEEDS:
        if name in raw:
            df = raw[name]
            parts.append(df.where(missing_any(FEEDS[name].required)).select(F.lit(name).alias("feed"), "file_date", F.to_json(F.struct(*df.columns)).alias("row")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def feed_quarantine(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Rejected rows counted per feed and delivery."""
    return rejected_counts(rejected_rows(raw))


def rejected_counts(rejected: DataFrame) -> DataFrame:
    return rejected.groupBy("feed", "file_date").agg(F.count(F.lit(1)).alias("rejected_rows"))


def _flag_unknown(df: DataFrame, column: str, known: DataFrame, flag: str) -> DataFrame:
    ids = known.select(F.col(column).alias(column)).where(F.col(column).isNotNull()).distinct().withColumn(flag, F.lit(False))
    return df.join(ids, column, "left").withColumn(
        flag, F.col(column).isNotNull() & F.col(flag).isNull()
    )


def results_delivery_audit(raw_results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Per results delivery: size, exact repeats, rows missing keys, repeated
    race-driver pairs and rows referring to unknown races, drivers or teams
    (unknown to every delivered version of those feeds)."""
    cols = FEEDS["results"].columns
    distinct_rows = raw_results.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
    per_delivery_distinct = distinct_rows.groupBy("file_date").agg(
        F.sum(F.col("copies") - 1).alias("repeat_rows"),
        F.count_if(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull()).alias("distinct_pair_rows"),
        F.count_distinct(
            F.when(F.col("race_id").isNotNull() & F.col("driver_id").isNotNull(), F.struct("race_id", "driver_id"))
        ).alias("pairs"),
    )
    flagged = raw_results.select("file_date", "result_id", "race_id", "driver_id", "constructor_id")
    flagged = _flag_unknown(flagged, "race_id", races, "unknown_race")
    flagged = _flag_unknown(flagged, "driver_id", drivers, "unknown_driver")
    flagged = _flag_unknown(flagged, "constructor_id", constructors, "unknown_constructor")
    per_delivery = flagged.groupBy("file_date").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("result_id").isNull() | F.col("race_id").isNull()).alias("missing_key_rows"),
        F.count_if("unknown_race").alias("unknown_race_rows"),
        F.count_if("unknown_driver").alias("unknown_driver_rows"),
        F.count_if("unknown_constructor").alias("unknown_constructor_rows"),
    )
    return per_delivery.join(per_delivery_distinct, "file_date", "inner").select(
        "file_date",
        "total_rows",
        F.col("repeat_rows").cast("bigint").alias("repeat_rows"),
        "missing_key_rows",
        (F.col("distinct_pair_rows") - F.col("pairs")).alias("pair_repeats"),
        "unknown_race_rows",
        "unknown_driver_rows",
        "unknown_constructor_rows",
    )


def orphan_results(results: DataFrame, races: DataFrame, drivers: DataFrame, constructors: DataFrame) -> DataFrame:
    """Current results referring to a null or unknown race, driver or team,
    with the first failing reference as the reason."""
    r = results.select("result_id", "race_id", "driver_id", "constructor_id")
    r = _flag_unknown(r, "race_id", races, "bad_race")
    r = _flag_unknown(r, "driver_id", drivers, "bad_driver")
    r = _flag_unknown(r, "constructor_id", constructors, "bad_constructor")
    reason = (
        F.when(F.col("race_id").isNull() | F.col("bad_race"), F.lit("race"))
        .when(F.col("driver_id").isNull() | F.col("bad_driver"), F.lit("driver"))
        .when(F.col("constructor_id").isNull() | F.col("bad_constructor"), F.lit("constructor"))
    )
    return r.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "result_id", "race_id", "driver_id", "constructor_id", "reason"
    )


def malformed_race_times(races: DataFrame) -> DataFrame:
    """Processed races whose date or start time cannot be read."""
    bad_date = F.col("race_date").isNotNull() & ~valid_date_text("race_date")
    time_given = F.col("race_time").isNotNull() & ~F.col("race_time").isin(*MISSING_MARKERS)
    bad_time = time_given & ~valid_clock_text("race_time")
    return races.where(bad_date | bad_time).select("race_id", "race_date", "race_time")


def touched_seasons(raw_results: DataFrame, raw_races: DataFrame, file_date: str) -> DataFrame:
    """Seasons of the races in one results delivery, with races as current at
    that delivery; these are the seasons a refresh must recompute."""
    ids = raw_results.where((F.col("file_date") == F.lit(file_date)) & F.col("race_id").isNotNull()).select("race_id").distinct()
    races_then = latest_as_of(raw_races.where(F.col("race_id").isNotNull()), ["race_id"], file_date)
    return (
        races_then.join(ids, "race_id", "left_semi")
        .select(F.col("season").alias("race_year"))
        .where(F.col("race_year").isNotNull())
        .distinct()
    )


# Reference SQL (DuckDB dialect, over the delivered feeds registered as views
# under their feed names). The tests run these next to the Spark jobs.

FEED_QUARANTINE_SQL = """
SELECT feed, file_date, count(*) AS rejected_rows FROM (
  SELECT 'races' AS feed, file_date FROM races WHERE race_id IS NULL
  UNION ALL SELECT 'drivers', file_date FROM drivers WHERE driver_id IS NULL
  UNION ALL SELECT 'results', file_date FROM results WHERE result_id IS NULL OR race_id IS NULL
  UNION ALL SELECT 'pit_stops', file_date FROM pit_stops WHERE race_id IS NULL OR driver_id IS NULL OR stop IS NULL
  UNION ALL SELECT 'lap_times', file_date FROM lap_times WHERE race_id IS NULL OR driver_id IS NULL OR lap IS NULL
  UNION ALL SELECT 'qualifying', file_date FROM qualifying WHERE qualify_id IS NULL OR race_id IS NULL
) GROUP BY feed, file_date
"""

RESULTS_DELIVERY_AUDIT_SQL = """
WITH d AS (SELECT DISTINCT * FROM results),
pairs AS (
  SELECT file_date, count(*) - count(DISTINCT (race_id, driver_id)) AS pair_repeats
  FROM d WHERE race_id IS NOT NULL AND driver_id IS NOT NULL GROUP BY file_date
)
SELECT r.file_date, count(*) AS total_rows,
       count(*) - (SELECT count(*) FROM d WHERE d.file_date = r.file_date) AS repeat_rows,
       count(*) FILTER (WHERE result_id IS NULL OR race_id IS NULL) AS missing_key_rows,
       coalesce(max(p.pair_repeats), 0) AS pair_repeats,
       count(*) FILTER (WHERE race_id IS NOT NULL AND race_id NOT IN (SELECT race_id FROM races WHERE race_id IS NOT NULL)) AS unknown_race_rows,
       count(*) FILTER (WHERE driver_id IS NOT NULL AND driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL)) AS unknown_driver_rows,
       count(*) FILTER (WHERE constructor_id IS NOT NULL AND constructor_id NOT IN (SELECT constructor_id FROM constructors)) AS unknown_constructor_rows
FROM results r LEFT JOIN pairs p ON r.file_date = p.file_date
GROUP BY r.file_date
"""

ORPHAN_RESULTS_SQL = f"""
WITH cur AS ({CURRENT_RESULTS_SQL})
SELECT result_id, race_id, driver_id, constructor_id, reason FROM (
  SELECT *, CASE
    WHEN race_id IS NULL OR race_id NOT IN (SELECT race_id FROM races WHERE race_id IS NOT NULL) THEN 'race'
    WHEN driver_id IS NULL OR driver_id NOT IN (SELECT driver_id FROM drivers WHERE driver_id IS NOT NULL) THEN 'driver'
    WHEN constructor_id IS NULL OR constructor_id NOT IN (SELECT constructor_id FROM constructors) THEN 'constructor'
  END AS reason FROM cur
) WHERE reason IS NOT NULL
"""

MALFORMED_RACE_TIMES_SQL = f"""
SELECT race_id, race_date, race_time FROM ({CURRENT_RACES_SQL})
WHERE (race_date IS NOT NULL AND NOT (regexp_full_match(race_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                                      AND try_strptime(race_date, '%Y-%m-%d') IS NOT NULL))
   OR (race_time IS NOT NULL AND race_time NOT IN ('\\N', '')
       AND NOT (regexp_full_match(race_time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
                AND try_strptime('2000-01-01 ' || race_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
"""


def touched_seasons_sql(file_date: str) -> str:
    """Reference SQL of :func:`touched_seasons` for one delivery."""
    return f"""
    WITH ids AS (SELECT DISTINCT race_id FROM results WHERE file_date = '{file_date}' AND race_id IS NOT NULL),
    then_races AS (
      SELECT * FROM races WHERE race_id IS NOT NULL AND file_date <= '{file_date}'
      QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY file_date DESC) = 1
    )
    SELECT DISTINCT season AS race_year FROM then_races WHERE race_id IN (SELECT race_id FROM ids) AND season IS NOT NULL
    """

TOUCHED_SEASONS_LATEST_SQL = """
WITH d AS (SELECT max(file_date) AS file_date FROM results),
ids AS (SELECT DISTINCT race_id FROM results WHERE file_date = (SELECT file_date FROM d) AND race_id IS NOT NULL),
then_races AS (
  SELECT * FROM races WHERE race_id IS NOT NULL AND file_date <= (SELECT file_date FROM d)
  QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY file_date DESC) = 1
)
SELECT DISTINCT season AS race_year FROM then_races WHERE race_id IN (SELECT race_id FROM ids) AND season IS NOT NULL
"""
