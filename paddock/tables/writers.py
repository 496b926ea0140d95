"""Table writers: replace, create, partition overwrite, upsert and delete on
Parquet tables in the session catalog.

Parquet tables have no MERGE or DELETE, so keyed updates are expressed as a
rewrite of only the partitions a change touches:

1. find the touched partitions (a bounded list: partition values),
2. read just those partitions, drop the rows being replaced (anti-join on
   the key) and union the new rows,
3. write that result to a new folder,
4. point the catalog's entries of those partitions at the new files.

Untouched partitions keep their files. A run that fails leaves each partition
either old or new, never missing, and rerunning the same change gives the same
table, so a restarted load converges. Replaced files stay in the table's folder
until you remove them. Writers assume a single writer per table.
"""

from __future__ import annotations

import contextlib
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedup import latest_per_key
from ..session import run_folder


@dataclass(frozen=True)
class MergeCounts:
    inserted: int
    updated: int


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create a database (at a location) if it does not exist."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}{where}")
    return name


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


class Catalog:
    """The session catalog's tables, for the functions below that change a
    table. :class:`paddock.tables.versions.Change` has the same methods."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def exists(self, table: str) -> bool:
        return table_exists(self.spark, table)

    def read(self, table: str) -> DataFrame:
        return self.spark.table(table)

    def read_partitions(self, table: str, partition_cols: Sequence[str], values: Iterable[tuple]) -> DataFrame:
        return self.spark.table(table).where(partition_filter(partition_cols, values))

    def overwrite_partitions(self, df: DataFrame, table: str, partition_cols: Sequence[str]) -> set[tuple]:
        return overwrite_partitions(df, table, partition_cols)

    def drop_partitions(self, table: str, partition_cols: Sequence[str], values: Iterable[tuple]) -> None:
        drop_partitions(self.spark, table, partition_cols, values)


@contextlib.contextmanager
def staging(spark: SparkSession):
    """Stage rows as Parquet in the shared checkpoint storage for the length
    of a block. Staged rows are read back from their files, which cuts their
    lineage: a table can be rewritten from rows read out of it, and a retried
    task never recomputes from an input that changed meanwhile. The folders
    made here are deleted when the block ends."""
    folders: list[str] = []

    def put(df: DataFrame) -> DataFrame:
        path = run_folder(spark, "stage")
        folders.append(path)
        df.write.mode("errorifexists").parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield put
    finally:
        for path in folders:
            _delete_folder(spark, path)


def _delete_folder(spark: SparkSession, path: str) -> None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def replace_table(df: DataFrame, table: str, partition_cols: Sequence[str] = ()) -> None:
    """Replace a managed table with the rows of ``df``."""
    w = df.write.mode("overwrite").format("parquet")
    if partition_cols:
        w = w.partitionBy(*partition_cols)
    w.saveAsTable(table)


def create_table(df: DataFrame, table: str) -> None:
    """Create a table; fails, changing nothing, if it already exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)


def write_external_table(df: DataFrame, table: str, path: str) -> None:
    """Write files at a chosen path and register a table over them; dropping
    the table leaves the files."""
    df.write.mode("errorifexists").format("parquet").option("path", path).saveAsTable(table)


def table_from_location(spark: SparkSession, table: str, path: str, fmt: str = "parquet", partition_cols: Sequence[str] = ()) -> None:
    """Declare a table over existing files, taking their schema; discover
    partition folders so every partition is visible."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING {fmt} LOCATION '{path}'")
    if partition_cols:
        spark.catalog.recoverPartitions(table)


def rebuild_table_as(spark: SparkSession, table: str, df: DataFrame) -> None:
    """Drop a table if it exists and create it from a query."""
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    df.write.format("parquet").saveAsTable(table)


def refresh_snapshot(df: DataFrame, table: str) -> None:
    """Replace a dimension with its latest delivery: ids missing from it go."""
    spark = df.sparkSession
    if not table_exists(spark, table):
        replace_table(df, table)
        return
    with staging(spark) as put:
        replace_table(put(df), table)


def overwrite_partitions(df: DataFrame, table: str, partition_cols: Sequence[str]) -> set[tuple]:
    """Replace the partitions present in ``df``, keep all others, and return
    the values of those replaced. Columns are bound by name.

    Creates the partitioned table on first load, before any file is written,
    so that a first load that failed can simply run again. ``df`` may read the
    table: no file of it is touched.
    """
    spark = df.sparkSession
    created = not table_exists(spark, table)
    if created:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet PARTITIONED BY ({', '.join(partition_cols)})")
    schema = spark.table(table).schema
    location = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"]
    folder = f"{location}/load-{uuid.uuid4().hex[:12]}"
    rows = df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in schema])
    rows.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols).parquet(folder)
    stored = spark.read.schema(schema).parquet(folder)
    # One row per partition.
    placed = stored.select(*partition_cols, F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")).distinct().collect()
    places = {tuple(r[:-1]): sql_literal(unquote(r[-1])) for r in placed}
    if places:
        added = " ".join(f"{partition_spec(partition_cols, value)} LOCATION {path}" for value, path in places.items())
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {added}")
    if not created:
        for value, path in places.items():
            spark.sql(f"ALTER TABLE {table} {partition_spec(partition_cols, value)} SET LOCATION {path}")
    spark.catalog.refreshTable(table)
    return set(places)


def partition_filter(partition_cols: Sequence[str], values: Iterable[tuple]) -> Column:
    """A predicate selecting the listed partitions (null values included)."""
    first, *others = partition_cols
    # One list per combination of the other columns keeps the predicate flat.
    lists: dict[tuple, list] = {}
    for value, *rest in values:
        lists.setdefault(tuple(rest), []).append(value)
    clauses = []
    for rest, firsts in lists.items():
        clause = F.col(first).isin([v for v in firsts if v is not None])
        if None in firsts:
            clause = F.coalesce(clause, F.lit(False)) | F.col(first).isNull()
        for c, v in zip(others, rest):
            clause = clause & (F.col(c).isNull() if v is None else (F.col(c) == F.lit(v)))
        clauses.append(clause)
    # Joined in halves, so that the predicate stays shallow.
    while len(clauses) > 1:
        clauses = [a | b for a, b in zip(clauses[::2], clauses[1::2])] + clauses[len(clauses) // 2 * 2 :]
    return clauses[0] if clauses else F.lit(False)


def _values(df: DataFrame, partition_cols: Sequence[str]) -> list[tuple]:
    """Distinct partition values of a change. Bounded by the table's number
    of partitions, which the partitioning scheme keeps small."""
    return [tuple(r) for r in df.select(*partition_cols).distinct().collect()]


def _key_condition(left: str, right: str, keys: Sequence[str], null_safe: bool) -> Column:
    cond = F.lit(True)
    for k in keys:
        a, b = F.col(f"{left}.{k}"), F.col(f"{right}.{k}")
        cond = cond & (a.eqNullSafe(b) if null_safe else (a == b))
    return cond


def assert_unique_keys(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail before any write when a change carries a key twice."""
    repeated = df.groupBy(*keys).count().where(F.col("count") > 1).limit(1).count()
    if repeated:
        raise ValueError(f"source has repeated keys {list(keys)}")


def merge_into(
    source: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    null_safe: bool = False,
    unique_source: bool = True,
    partition_of: dict[str, Column] | None = None,
    counts: bool = False,
    check_unique: bool = True,
    stage_source: bool = False,
    stored_in: set[tuple] | None = None,
    tables: Catalog | None = None,
) -> MergeCounts | None:
    """Upsert ``source`` into a partitioned table on ``keys``.

    Stored rows matching a source row on every key are replaced by all the
    source values; other source rows are inserted; other stored rows stay.
    Plain equality never matches null keys; ``null_safe`` treats null as a
    value. A source carrying a key twice is rejected before any write
    (``check_unique=False`` skips the check for a source that is unique by
    construction, such as a grouped aggregate or a latest-version dedup on
    the key). Creates the partitioned table on first load. With ``counts``, returns
    how many source rows were inserted and how many replaced a stored row.
    ``stage_source`` materializes an expensive source once instead of
    evaluating it for each step; without it, the source must not read the
    table it is merged into. ``stored_in`` names all partitions of the new
    rows and of stored rows with their keys, if the caller knows them. ``tables`` is
    where the table is, by default the session catalog.
    """
    spark = source.sparkSession
    tables = tables or Catalog(spark)
    check = unique_source and check_unique
    if not tables.exists(table):
        if check:
            assert_unique_keys(source, keys)
        tables.overwrite_partitions(source, table, partition_cols)
        return MergeCounts(inserted=tables.read(table).count(), updated=0) if counts else None
    target = tables.read(table)
    source = source.select(*target.columns)
    with staging(spark) as put:
        if stage_source:
            source = put(source)
        if check:
            assert_unique_keys(source, keys)
        source_keys = source.select(*keys).distinct()
        if stored_in is None:
            parts = _touched(source, source_keys, target, keys, partition_cols, partition_of, null_safe)
        else:
            parts = stored_in
        if not parts:
            return MergeCounts(0, 0) if counts else None
        touched = tables.read_partitions(table, partition_cols, parts)
        stats = None
        if counts:
            marked = touched.select(*keys).withColumn("__matched", F.lit(True)).alias("t")
            stats = (
                source.alias("s")
                .join(marked, _key_condition("s", "t", keys, null_safe), "left_outer")
                .agg(F.count(F.lit(1)).alias("total"), F.count("t.__matched").alias("updated"))
                .first()
            )
        kept = touched.alias("t").join(source_keys.alias("s"), _key_condition("t", "s", keys, null_safe), "left_anti")
        remaining = tables.overwrite_partitions(kept.unionByName(source), table, partition_cols)
    tables.drop_partitions(table, partition_cols, parts - remaining)
    if stats is None:
        return None
    return MergeCounts(inserted=int(stats["total"]) - int(stats["updated"]), updated=int(stats["updated"]))


def _touched(
    source: DataFrame,
    keys_df: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    partition_of: dict[str, Column] | None,
    null_safe: bool,
) -> set[tuple]:
    """Partitions a change touches.

    Besides the new rows' partitions, a change touches those holding stored
    rows of its keys: none more when the key contains the partition columns,
    computed when ``partition_of`` derives them from the key, and otherwise
    found by a semi-join that reads only key and partition columns."""
    found = source.select(*partition_cols)
    if partition_of is not None:
        found = found.unionByName(keys_df.select(*[partition_of[c].alias(c) for c in partition_cols]))
    elif not all(c in keys for c in partition_cols):
        stored = target.select(*keys, *[c for c in partition_cols if c not in keys]).alias("t")
        hits = stored.join(keys_df.alias("s"), _key_condition("t", "s", keys, null_safe), "left_semi")
        found = found.unionByName(hits.select(*partition_cols))
    return set(_values(found, partition_cols))


def merge_latest(
    source: DataFrame,
    table: str,
    keys: Sequence[str],
    partition_cols: Sequence[str],
    version: str = "file_date",
    partition_of: dict[str, Column] | None = None,
) -> None:
    """Upsert keeping, per key, the row with the greatest ``version`` among
    the stored row and the source rows. The outcome does not depend on the
    order changes arrive in, and applying a change twice changes nothing,
    so a replayed micro-batch is harmless."""
    spark = source.sparkSession
    if not table_exists(spark, table):
        overwrite_partitions(latest_per_key(source, keys, version), table, partition_cols)
        return
    target = spark.table(table)
    source = source.select(*target.columns)
    source_keys = source.select(*keys).distinct()
    parts = _touched(source, source_keys, target, keys, partition_cols, partition_of, False)
    if not parts:
        return
    touched = target.where(partition_filter(partition_cols, parts))
    competing = touched.join(source_keys, list(keys), "left_semi").unionByName(source)
    kept = touched.join(source_keys, list(keys), "left_anti")
    remaining = overwrite_partitions(kept.unionByName(latest_per_key(competing, keys, version)), table, partition_cols)
    drop_partitions(spark, table, partition_cols, parts - remaining)


def replace_groups(
    source: DataFrame,
    table: str,
    group_keys: Sequence[str],
    partition_cols: Sequence[str],
    groups: DataFrame | None = None,
    partition_of: dict[str, Column] | None = None,
    stored_in: set[tuple] | None = None,
    tables: Catalog | None = None,
) -> None:
    """Replace every stored row of the groups in ``groups`` (default: the
    groups present in ``source``) with the source's rows of those groups;
    repeats in the source are kept. A group with no source rows is emptied
    and a partition left empty is dropped. The source must not read the
    table it replaces rows in. ``stored_in`` and ``tables`` are those of
    :func:`merge_into`."""
    tables = tables or Catalog(source.sparkSession)
    if not tables.exists(table):
        tables.overwrite_partitions(source, table, partition_cols)
        return
    target = tables.read(table)
    source = source.select(*target.columns)
    groups = (source if groups is None else groups).select(*group_keys).distinct()
    if stored_in is None:
        parts = _touched(source, groups, target, group_keys, partition_cols, partition_of, True)
    else:
        parts = stored_in
    if not parts:
        return
    touched = tables.read_partitions(table, partition_cols, parts)
    others = touched.alias("t").join(groups.alias("g"), _key_condition("t", "g", group_keys, True), "left_anti")
    remaining = tables.overwrite_partitions(others.unionByName(source), table, partition_cols)
    tables.drop_partitions(table, partition_cols, parts - remaining)


def sql_literal(v) -> str:
    if isinstance(v, str):
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(v)


def partition_spec(partition_cols: Sequence[str], value: tuple) -> str:
    spec = ", ".join(f"{c} = {'NULL' if v is None else sql_literal(v)}" for c, v in zip(partition_cols, value))
    return f"PARTITION ({spec})"


def drop_partitions(spark: SparkSession, table: str, partition_cols: Sequence[str], values: Iterable[tuple]) -> None:
    """Drop the listed partitions of a managed table (files go with them)."""
    specs = [partition_spec(partition_cols, value) for value in values]
    if specs:
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS {', '.join(specs)}")


def drop_partitions_append(df: DataFrame, table: str, partition_cols: Sequence[str]) -> None:
    """Drop every stored partition the batch carries, then append the batch.
    Only for managed tables: an external table's dropped files would return."""
    spark = df.sparkSession
    if not table_exists(spark, table):
        df.write.format("parquet").partitionBy(*partition_cols).saveAsTable(table)
        return
    drop_partitions(spark, table, partition_cols, _values(df, partition_cols))
    df.select(*spark.table(table).columns).write.insertInto(table)


def drop_groups_append(df: DataFrame, table: str, group_keys: Sequence[str], partition_cols: Sequence[str]) -> None:
    """Drop the stored rows of every group the batch carries, then append the
    batch. A partition may hold many groups, as long as all rows of a group lie
    in the same one; other groups' rows stay. Only for managed tables."""
    spark = df.sparkSession
    if not table_exists(spark, table):
        df.hint("rebalance", *partition_cols).write.format("parquet").partitionBy(*partition_cols).saveAsTable(table)
        return
    parts = set(_values(df, partition_cols))
    touched = spark.table(table).where(partition_filter(partition_cols, parts))
    others = touched.join(df.select(*group_keys).distinct(), list(group_keys), "left_anti")
    remaining = overwrite_partitions(others, table, partition_cols)
    drop_partitions(spark, table, partition_cols, parts - remaining)
    df.select(*spark.table(table).columns).hint("rebalance", *partition_cols).write.insertInto(table)


def delete_where(spark: SparkSession, table: str, predicate: Column, partition_cols: Sequence[str]) -> int:
    """Delete rows where ``predicate`` is true (null counts as false).
    Rewrites only partitions holding matches and drops those left empty.
    Returns the number of rows deleted."""
    target = spark.table(table)
    hit = F.coalesce(predicate, F.lit(False))
    matched = target.where(hit)
    parts = set(_values(matched, partition_cols))
    if not parts:
        return 0
    deleted = matched.count()
    touched = target.where(partition_filter(partition_cols, parts))
    remaining = overwrite_partitions(touched.where(~hit), table, partition_cols)
    drop_partitions(spark, table, partition_cols, parts - remaining)
    return deleted


# Views ------------------------------------------------------------------------


def query_temp_view(df: DataFrame, name: str) -> DataFrame:
    """A view visible to SQL in this session."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def query_global_view(df: DataFrame, name: str) -> DataFrame:
    """A view shared by every session of the application (``global_temp``)."""
    df.createOrReplaceGlobalTempView(name)
    return df.sparkSession.table(f"global_temp.{name}")


def query_stored_view(spark: SparkSession, name: str, select_sql: str) -> DataFrame:
    """A named query stored in the catalog."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {select_sql}")
    return spark.table(name)
