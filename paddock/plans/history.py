"""Every version of a driver, with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key, reject_missing
from . import ingest

DRIVER_VALUES = ["driver_ref", "number", "code", "driver_name", "dob", "nationality"]


def driver_history(raw: DataFrame) -> DataFrame:
    """One row for each driver and period with unchanged values.

    A period starts with the delivery that brings new values and ends before
    the one that changes them; the current one has no ``valid_to``. Values are
    compared exactly, null with null. A driver missing from a delivery keeps
    the period, and values that return after a change start a new one.
    """
    versions = ingest.drivers_conformed(latest_per_key(reject_missing(raw, ["driver_id"]), ["driver_id", "file_date"]))
    by_date = Window.partitionBy("driver_id").orderBy("file_date")
    values = F.struct(*DRIVER_VALUES)
    first = F.lag("file_date").over(by_date).isNull()
    starts = versions.withColumn("starts", first | ~values.eqNullSafe(F.lag(values).over(by_date))).where("starts")
    return starts.select(
        "driver_id", *DRIVER_VALUES, F.col("file_date").alias("valid_from"), F.lead("file_date").over(by_date).alias("valid_to")
    )


DRIVER_HISTORY_SQL = """
WITH versions AS (
  SELECT DISTINCT driver_id, driver_ref, car_number AS number, code, name.forename || ' ' || name.surname AS driver_name,
         dob, nationality, file_date
  FROM drivers WHERE driver_id IS NOT NULL
),
before AS (
  SELECT v.*, (SELECT max(p.file_date) FROM versions p WHERE p.driver_id = v.driver_id AND p.file_date < v.file_date) AS previous
  FROM versions v
),
starts AS (
  SELECT b.* FROM before b LEFT JOIN versions p ON p.driver_id = b.driver_id AND p.file_date = b.previous
  WHERE p.driver_id IS NULL OR (b.driver_ref, b.number, b.code, b.driver_name, b.dob, b.nationality)
        IS DISTINCT FROM (p.driver_ref, p.number, p.code, p.driver_name, p.dob, p.nationality)
)
SELECT driver_id, driver_ref, number, code, driver_name, dob, nationality, file_date AS valid_from,
       (SELECT min(n.file_date) FROM starts n WHERE n.driver_id = s.driver_id AND n.file_date > s.file_date) AS valid_to
FROM starts s
"""
