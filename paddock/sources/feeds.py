"""Declarations of the eight championship feeds.

Each feed is declared once: the schema its files are read with, the raw file
format it arrives in, the key that identifies a row and the key columns a row
must carry to be accepted. One ingestion routine serves every feed from these
declarations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Feed:
    name: str
    schema: str  # DDL, in file column order (CSV binds by position)
    raw_format: str  # csv | json
    header: bool = False  # CSV only
    multiline: bool = False  # JSON only: one document spans many lines
    folder: bool = False  # the feed is a folder of files rather than one file
    key: tuple[str, ...] = ()  # identifies one current row
    required: tuple[str, ...] = ()  # rows lacking any of these are rejected
    dated: bool = True  # carries file_date, the delivery it came in

    @property
    def struct(self) -> StructType:
        return StructType.fromDDL(self.schema)

    @property
    def columns(self) -> list[str]:
        """Top-level column names, read from the DDL without a session."""
        names, depth, start = [], 0, 0
        for i, ch in enumerate(self.schema + ","):
            if ch == "<":
                depth += 1
            elif ch == ">":
                depth -= 1
            elif ch == "," and depth == 0:
                names.append(self.schema[start:i].strip().split(" ", 1)[0])
                start = i + 1
        return names


CIRCUITS = Feed(
    "circuits",
    "circuit_id BIGINT, circuit_ref STRING, circuit_name STRING, location STRING, "
    "country STRING, lat DOUBLE, lng DOUBLE, alt INT, url STRING",
    "csv",
    header=True,
    key=("circuit_id",),
    required=("circuit_id",),
    dated=False,
)

RACES = Feed(
    "races",
    "race_id BIGINT, season INT, round_no INT, circuit_id BIGINT, race_name STRING, "
    "race_date STRING, race_time STRING, url STRING, file_date STRING",
    "csv",
    header=True,
    key=("race_id",),
    required=("race_id",),
)

CONSTRUCTORS = Feed(
    "constructors",
    "constructor_id BIGINT, constructor_ref STRING, constructor_name STRING, "
    "nationality STRING, url STRING",
    "json",
    key=("constructor_id",),
    required=("constructor_id",),
    dated=False,
)

DRIVERS = Feed(
    "drivers",
    "driver_id BIGINT, driver_ref STRING, car_number INT, code STRING, "
    "name STRUCT<forename: STRING, surname: STRING>, dob DATE, nationality STRING, "
    "url STRING, file_date STRING",
    "json",
    key=("driver_id",),
    required=("driver_id",),
)

RESULTS = Feed(
    "results",
    "result_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
    "car_number INT, grid INT, position INT, position_text STRING, position_order INT, "
    "points DOUBLE, laps INT, finish_time STRING, milliseconds BIGINT, fastest_lap INT, "
    "fastest_lap_rank INT, fastest_lap_time STRING, fastest_lap_speed STRING, "
    "status_id INT, file_date STRING",
    "json",
    key=("result_id",),
    required=("result_id", "race_id"),
)

PIT_STOPS = Feed(
    "pit_stops",
    "race_id BIGINT, driver_id BIGINT, stop INT, lap INT, local_time STRING, "
    "duration STRING, milliseconds STRING, file_date STRING",
    "json",
    multiline=True,
    key=("race_id", "driver_id", "stop"),
    required=("race_id", "driver_id", "stop"),
)

LAP_TIMES = Feed(
    "lap_times",
    "race_id BIGINT, driver_id BIGINT, lap INT, position INT, lap_time STRING, "
    "milliseconds STRING, file_date STRING",
    "csv",
    folder=True,
    key=("race_id", "driver_id", "lap"),
    required=("race_id", "driver_id", "lap"),
)

QUALIFYING = Feed(
    "qualifying",
    "qualify_id BIGINT, race_id BIGINT, driver_id BIGINT, constructor_id BIGINT, "
    "car_number INT, position INT, q1 STRING, q2 STRING, q3 STRING, file_date STRING",
    "json",
    multiline=True,
    folder=True,
    key=("qualify_id",),
    required=("qualify_id", "race_id"),
)

FEEDS: dict[str, Feed] = {
    f.name: f
    for f in (CIRCUITS, RACES, CONSTRUCTORS, DRIVERS, RESULTS, PIT_STOPS, LAP_TIMES, QUALIFYING)
}

# Dimensions are loaded before facts inside one delivery, so facts of a
# delivery always join against the dimensions delivered with them.
LOAD_ORDER = ("circuits", "races", "constructors", "drivers", "results", "pit_stops", "lap_times", "qualifying")
