"""Readers for raw feed files, delivered tables and catalog tables.

Raw feeds are read with their declared schema (never inferred, except where
inference is the point), permissively: a mistyped value becomes null and a
broken JSON line an all-null row, so one bad line never fails a load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .feeds import FEEDS, Feed


# Feeds use standard CSV quoting: fields holding commas or quotes are quoted
# and a quote inside is doubled.
CSV_OPTIONS = {"quote": '"', "escape": '"'}


def scan_csv_header(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Typed CSV with a header line that is skipped."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("header", True).option("mode", "PERMISSIVE").csv(path)


def scan_csv_directory(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Every headerless CSV file in a folder, typed by position."""
    return spark.read.schema(schema).options(**CSV_OPTIONS).option("header", False).option("mode", "PERMISSIVE").csv(path)


def scan_csv_untyped(spark: SparkSession, path: str) -> DataFrame:
    """CSV as text columns _c0, _c1, ...; a header line is just a data row.
    Spaces are kept and an empty field reads as null."""
    return spark.read.options(**CSV_OPTIONS).option("header", False).csv(path)


def scan_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """One typed JSON record per line; nested structs are declared in the schema."""
    return spark.read.schema(schema).option("mode", "PERMISSIVE").json(path)


def scan_json_multiline(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """JSON documents spanning lines (an array of records or one record per
    file); works on one file or a folder. Such files are not splittable, so
    a feed scales by its number of files."""
    return spark.read.schema(schema).option("multiLine", True).option("mode", "PERMISSIVE").json(path)


def scan_json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Multi-line JSON with the schema inferred from the data."""
    return spark.read.option("multiLine", True).json(path)


def read_raw_feed(spark: SparkSession, path: str, feed: Feed | str) -> DataFrame:
    """Read one feed in its raw delivery format with its declared schema."""
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    if feed.raw_format == "csv":
        if feed.header:
            return scan_csv_header(spark, path, feed.schema)
        return scan_csv_directory(spark, path, feed.schema)
    if feed.multiline:
        return scan_json_multiline(spark, path, feed.schema)
    return scan_json_lines(spark, path, feed.schema)


def scan_dated_batch(spark: SparkSession, root: str, file_date: str, feed: Feed | str) -> DataFrame:
    """One feed of one delivery: ``root/<file_date>/<feed file or folder>``.

    The delivery date is stamped on every row as ``file_date``.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    suffix = "" if feed.folder else (".csv" if feed.raw_format == "csv" else ".json")
    df = read_raw_feed(spark, f"{root.rstrip('/')}/{file_date}/{feed.name}{suffix}", feed)
    if feed.dated:
        df = df.withColumn("file_date", F.lit(file_date))
    return df


def dated_feeds(spark: SparkSession, root: str) -> dict[str, set[str]]:
    """The delivery dates for which ``root/<file_date>/`` holds each feed."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    files = path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[str, set[str]] = {}
    for status in files.globStatus(path(f"{root.rstrip('/')}/*/*")) or []:
        file_date, name = status.getPath().toString().split("/")[-2:]
        feed = name.split(".")[0]
        if feed in FEEDS:
            found.setdefault(feed, set()).add(file_date)
    return found


def read_delivered(spark: SparkSession, data_dir: str, feed: Feed | str) -> DataFrame:
    """A feed as delivered in columnar form: ``<data_dir>/<feed>.parquet``.

    Columns are selected and cast to the declared schema, so a job sees the
    same types whether its input came as raw text files or as Parquet.
    """
    feed = FEEDS[feed] if isinstance(feed, str) else feed
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{feed.name}.parquet")
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in feed.struct.fields])
