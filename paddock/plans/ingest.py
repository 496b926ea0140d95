"""Ingestion: raw feed rows to processed tables.

Each function takes the feed as read (raw files or delivered Parquet, with
the declared schema) and returns the processed table's rows: project column
names, the current version of every key, and one load time stamped on every
row. Writing is left to the load strategies in :mod:`paddock.plans.loads`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import full_name, load_stamp, start_timestamp
from ..operators.dedup import highest_per_group, latest_per_key, reject_missing
from ..sources.feeds import FEEDS

LoadTime = dt.datetime | str | None

CIRCUIT_COLUMNS = {
    "circuit_id": "circuit_id",
    "circuit_ref": "circuit_ref",
    "circuit_name": "circuit_name",
    "location": "circuit_location",
    "country": "country",
    "lat": "latitude",
    "lng": "longitude",
    "alt": "altitude",
}

RESULT_COLUMNS = FEEDS["results"].columns


def circuits(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Processed circuits: renamed columns, url dropped, text untouched."""
    return raw.select(
        *[F.col(a).alias(b) for a, b in CIRCUIT_COLUMNS.items()],
        load_stamp(load_time).alias("ingestion_date"),
    )


def races_conformed(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Project one races row to the processed shape (no versioning)."""
    return raw.select(
        "race_id",
        F.col("season").alias("race_year"),
        F.col("round_no").alias("round"),
        "circuit_id",
        "race_name",
        "race_date",
        "race_time",
        start_timestamp("race_date", "race_time").alias("race_timestamp"),
        "file_date",
        load_stamp(load_time).alias("ingestion_date"),
    )


def races(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Processed races: the latest delivered version of every race, with a
    start timestamp that is null (never an error) for malformed times."""
    current = latest_per_key(reject_missing(raw, ["race_id"]), ["race_id"])
    return races_conformed(current, load_time)


def constructors(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Processed teams: renamed columns, url dropped; namesakes stay apart."""
    return raw.select(
        "constructor_id",
        "constructor_ref",
        "constructor_name",
        "nationality",
        load_stamp(load_time).alias("ingestion_date"),
    )


def drivers_conformed(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Project one drivers row to the processed shape (no versioning)."""
    return raw.select(
        "driver_id",
        "driver_ref",
        F.col("car_number").alias("number"),
        "code",
        full_name("name").alias("driver_name"),
        "dob",
        "nationality",
        "file_date",
        load_stamp(load_time).alias("ingestion_date"),
    )


def drivers(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Processed drivers: each driver's latest delivered version, with the
    nested name flattened to "forename surname" exactly as delivered."""
    current = latest_per_key(reject_missing(raw, ["driver_id"]), ["driver_id"])
    return drivers_conformed(current, load_time)


def drivers_snapshot(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Drivers of the latest delivery alone (the snapshot strategy): drivers
    missing from that delivery are gone."""
    latest = raw.select(F.max("file_date")).scalar()
    batch = raw.where(F.col("file_date") == latest)
    current = latest_per_key(reject_missing(batch, ["driver_id"]), ["driver_id"])
    return drivers_conformed(current, load_time)


def clean_results_batch(raw: DataFrame) -> DataFrame:
    """Results rows usable as keyed rows: both keys present, exact repeats
    collapsed, and per race and driver only the highest result id."""
    keyed = reject_missing(raw, FEEDS["results"].required)
    current = latest_per_key(keyed, ["result_id"])
    return highest_per_group(current, ["race_id", "driver_id"], "result_id")


def results(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Current results: latest version per result id, then one result (the
    highest id) per race and driver. Unknown ids of other tables are kept."""
    return clean_results_batch(raw).select(*RESULT_COLUMNS, load_stamp(load_time).alias("ingestion_date"))


def _latest_keyed(raw: DataFrame, feed: str, load_time: LoadTime, cluster: tuple[str, ...] = ()) -> DataFrame:
    f = FEEDS[feed]
    rows = reject_missing(raw, f.required)
    if cluster:
        rows = rows.repartition(*cluster)
    current = latest_per_key(rows, list(f.key))
    return current.select(*f.columns, load_stamp(load_time).alias("ingestion_date"))


def pit_stops(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Current pit stops: one row per race, driver and stop. Rows are
    partitioned by race and driver, which serves the dedup on the full key
    and the per-car reports after it with one shuffle."""
    return _latest_keyed(raw, "pit_stops", load_time, ("race_id", "driver_id"))


def lap_times(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Current laps: one row per race, driver and lap. Partitioned by race
    and driver like :func:`pit_stops`; a busy driver's laps still spread
    over the races they drove."""
    return _latest_keyed(raw, "lap_times", load_time, ("race_id", "driver_id"))


def qualifying(raw: DataFrame, load_time: LoadTime = None) -> DataFrame:
    """Current qualifying: one row per qualify id."""
    return _latest_keyed(raw, "qualifying", load_time)


CONFORM = {
    "circuits": circuits,
    "races": races,
    "constructors": constructors,
    "drivers": drivers,
    "results": results,
    "pit_stops": pit_stops,
    "lap_times": lap_times,
    "qualifying": qualifying,
}


# Reference SQL (DuckDB dialect, over the delivered feeds registered as views
# under their feed names). The tests run these next to the Spark jobs.

LOAD_TIME_SQL = "TIMESTAMP '2026-07-06 00:00:00'"

CURRENT_RACES_SQL = f"""
SELECT race_id, season AS race_year, round_no AS round, circuit_id, race_name, race_date, race_time,
       CASE WHEN regexp_full_match(race_date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
             AND regexp_full_match(race_time, '[0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN try_strptime(race_date || ' ' || race_time, '%Y-%m-%d %H:%M:%S') END AS race_timestamp,
       file_date, {LOAD_TIME_SQL} AS ingestion_date
FROM races WHERE race_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id ORDER BY file_date DESC) = 1
"""

CURRENT_DRIVERS_SQL = f"""
SELECT driver_id, driver_ref, car_number AS number, code,
       name.forename || ' ' || name.surname AS driver_name, dob, nationality, file_date,
       {LOAD_TIME_SQL} AS ingestion_date
FROM drivers WHERE driver_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY file_date DESC) = 1
"""

SNAPSHOT_DRIVERS_SQL = f"""
SELECT driver_id, driver_ref, car_number AS number, code,
       name.forename || ' ' || name.surname AS driver_name, dob, nationality, file_date,
       {LOAD_TIME_SQL} AS ingestion_date
FROM drivers WHERE driver_id IS NOT NULL AND file_date = (SELECT max(file_date) FROM drivers)
QUALIFY row_number() OVER (PARTITION BY driver_id ORDER BY file_date DESC) = 1
"""

CURRENT_CIRCUITS_SQL = f"""
SELECT circuit_id, circuit_ref, circuit_name, location AS circuit_location, country,
       lat AS latitude, lng AS longitude, alt AS altitude, {LOAD_TIME_SQL} AS ingestion_date
FROM circuits
"""

CURRENT_CONSTRUCTORS_SQL = f"""
SELECT constructor_id, constructor_ref, constructor_name, nationality, {LOAD_TIME_SQL} AS ingestion_date
FROM constructors
"""

CURRENT_RESULTS_SQL = f"""
WITH latest AS (
  SELECT * FROM results WHERE result_id IS NOT NULL AND race_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY result_id ORDER BY file_date DESC) = 1
)
SELECT *, {LOAD_TIME_SQL} AS ingestion_date FROM latest
WHERE driver_id IS NULL
   OR result_id = (SELECT max(l2.result_id) FROM latest l2
                   WHERE l2.race_id = latest.race_id AND l2.driver_id = latest.driver_id)
"""

CURRENT_PIT_STOPS_SQL = f"""
SELECT *, {LOAD_TIME_SQL} AS ingestion_date FROM pit_stops
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND stop IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, stop ORDER BY file_date DESC) = 1
"""

CURRENT_LAP_TIMES_SQL = f"""
SELECT *, {LOAD_TIME_SQL} AS ingestion_date FROM lap_times
WHERE race_id IS NOT NULL AND driver_id IS NOT NULL AND lap IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY race_id, driver_id, lap ORDER BY file_date DESC) = 1
"""

CURRENT_QUALIFYING_SQL = f"""
SELECT *, {LOAD_TIME_SQL} AS ingestion_date FROM qualifying
WHERE qualify_id IS NOT NULL AND race_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY qualify_id ORDER BY file_date DESC) = 1
"""
