"""Table writers on small tables built by the tests: partition overwrite,
upsert, group replacement, delete and drop-then-append."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from paddock import session
from paddock.tables import writers

SCHEMA = "k BIGINT, v STRING, p INT"


@pytest.fixture()
def db(spark):
    name = f"t_{uuid.uuid4().hex[:8]}"
    writers.ensure_database(spark, name, session.run_folder(spark, name))
    return name


def rows(spark, table):
    return sorted(tuple(r) for r in spark.table(table).select("k", "v", "p").collect())


def files_of(spark, table, p):
    return sorted(f for f in spark.table(table).where(F.col("p") == p).inputFiles())


def test_overwrite_partitions_replaces_only_batch_partitions(spark, db):
    t = f"{db}.facts"
    writers.overwrite_partitions(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], SCHEMA), t, ["p"])
    before = files_of(spark, t, 2)
    # Columns in another order are bound by name; partition 1 shrinks.
    writers.overwrite_partitions(spark.createDataFrame([(1, "z", "x")], "p INT, v STRING, kk STRING").select("p", "v", F.lit(9).cast("bigint").alias("k")), t, ["p"])
    assert rows(spark, t) == [(3, "c", 2), (9, "z", 1)]
    assert files_of(spark, t, 2) == before
    # An empty batch changes nothing.
    writers.overwrite_partitions(spark.createDataFrame([], SCHEMA), t, ["p"])
    assert rows(spark, t) == [(3, "c", 2), (9, "z", 1)]


def test_overwrite_mode_is_left_alone(spark, db):
    t = f"{db}.facts"
    writers.overwrite_partitions(spark.createDataFrame([(1, "a", 1)], SCHEMA), t, ["p"])
    writers.overwrite_partitions(spark.createDataFrame([(1, "b", 1)], SCHEMA), t, ["p"])
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode").lower() == "static"


def test_failed_writes_lose_nothing_and_can_run_again(spark, db):
    t = f"{db}.facts"
    good = spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 2)], SCHEMA)
    failing = good.withColumn("v", F.when(F.col("k") == 3, F.raise_error(F.lit("stopped"))).otherwise(F.col("v")))
    with pytest.raises(Exception, match="stopped"):
        writers.merge_into(failing, t, ["k"], ["p"], check_unique=False)
    writers.merge_into(good, t, ["k"], ["p"])
    before = set(spark.table(t).collect())
    assert len(before) == 3
    with pytest.raises(Exception, match="stopped"):
        writers.merge_into(failing, t, ["k"], ["p"], check_unique=False)
    assert set(spark.table(t).collect()) == before


def test_a_write_stopped_between_partitions_converges(spark, db, monkeypatch):
    t = f"{db}.facts"
    writers.merge_into(spark.createDataFrame([(1, "a", 1), (2, "b", None), (3, "c", 2)], SCHEMA), t, ["k"], ["p"])
    change = spark.createDataFrame([(1, "A", 1), (2, "B", None), (4, "D", 2)], SCHEMA)
    sql, switched = type(spark).sql, []

    def stops(self, query, *args, **kwargs):
        if "SET LOCATION" in query:
            if switched:
                raise RuntimeError("stopped")
            switched.append(query)
        return sql(self, query, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", stops)
        with pytest.raises(RuntimeError, match="stopped"):
            writers.merge_into(change, t, ["k"], ["p"])
    # Each partition is whole, old or new.
    assert {1, 2, 3} <= {r["k"] for r in spark.table(t).collect()}
    writers.merge_into(change, t, ["k"], ["p"])
    assert {(r["k"], r["v"], r["p"]) for r in spark.table(t).collect()} == {(1, "A", 1), (2, "B", None), (3, "c", 2), (4, "D", 2)}


def test_merge_updates_inserts_and_keeps(spark, db):
    t = f"{db}.dim"
    writers.merge_into(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], SCHEMA), t, ["k"], ["p"])
    untouched = files_of(spark, t, 2)
    counts = writers.merge_into(spark.createDataFrame([(2, "B", 1), (4, "d", 1)], SCHEMA), t, ["k"], ["p"], counts=True)
    assert counts == writers.MergeCounts(inserted=1, updated=1)
    assert rows(spark, t) == [(1, "a", 1), (2, "B", 1), (3, "c", 2), (4, "d", 1)]
    assert files_of(spark, t, 2) == untouched
    # Replaying the same change gives the same table.
    writers.merge_into(spark.createDataFrame([(2, "B", 1), (4, "d", 1)], SCHEMA), t, ["k"], ["p"])
    assert rows(spark, t) == [(1, "a", 1), (2, "B", 1), (3, "c", 2), (4, "d", 1)]


def test_merge_rejects_repeated_keys_before_writing(spark, db):
    t = f"{db}.dim"
    writers.merge_into(spark.createDataFrame([(1, "a", 1)], SCHEMA), t, ["k"], ["p"])
    with pytest.raises(ValueError):
        writers.merge_into(spark.createDataFrame([(1, "x", 1), (1, "y", 1)], SCHEMA), t, ["k"], ["p"])
    assert rows(spark, t) == [(1, "a", 1)]


def test_null_keys_never_match_unless_null_safe(spark, db):
    plain, safe = f"{db}.plain", f"{db}.safe"
    for _ in range(2):
        writers.merge_into(spark.createDataFrame([(None, "n", 1)], SCHEMA), plain, ["k"], ["p"])
        writers.merge_into(spark.createDataFrame([(None, "n", 1)], SCHEMA), safe, ["k"], ["p"], null_safe=True)
    assert spark.table(plain).count() == 2
    assert spark.table(safe).count() == 1


def test_merge_finds_rows_stored_in_another_partition(spark, db):
    t = f"{db}.moves"
    writers.merge_into(spark.createDataFrame([(1, "a", 1), (2, "b", 2)], SCHEMA), t, ["k"], ["p"])
    writers.merge_into(spark.createDataFrame([(1, "a2", 2)], SCHEMA), t, ["k"], ["p"])
    assert rows(spark, t) == [(1, "a2", 2), (2, "b", 2)]


def test_replace_groups_keeps_repeats_and_drops_emptied_partitions(spark, db):
    t = f"{db}.groups"
    writers.replace_groups(spark.createDataFrame([(1, "a", 1), (1, "a", 1), (2, "b", 2)], SCHEMA), t, ["k"], ["p"])
    assert rows(spark, t) == [(1, "a", 1), (1, "a", 1), (2, "b", 2)]
    # Group 2 moves to partition 3 and leaves partition 2 empty.
    writers.replace_groups(spark.createDataFrame([(2, "c", 3), (2, "c", 3)], SCHEMA), t, ["k"], ["p"])
    assert rows(spark, t) == [(1, "a", 1), (1, "a", 1), (2, "c", 3), (2, "c", 3)]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {t}").collect()] == ["p=1", "p=3"]


def test_delete_where_keeps_null_predicate_and_drops_empty_partition(spark, db):
    t = f"{db}.wide"
    writers.overwrite_partitions(spark.createDataFrame([(1, "a", 1), (2, None, 1), (3, "a", 2)], SCHEMA), t, ["p"])
    deleted = writers.delete_where(spark, t, F.col("v") == "a", ["p"])
    assert deleted == 2
    assert rows(spark, t) == [(2, None, 1)]
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {t}").collect()] == ["p=1"]


def test_drop_partitions_append_replaces_whole_partitions(spark, db):
    t = f"{db}.races"
    writers.drop_partitions_append(spark.createDataFrame([(1, "a", 1), (2, "b", 1), (3, "c", 2)], SCHEMA), t, ["p"])
    writers.drop_partitions_append(spark.createDataFrame([(4, "d", 1)], SCHEMA), t, ["p"])
    assert rows(spark, t) == [(3, "c", 2), (4, "d", 1)]


def test_drop_groups_append_keeps_other_groups_of_a_partition(spark, db):
    t = f"{db}.drop_groups"
    writers.drop_groups_append(spark.createDataFrame([(1, "a", 1), (1, "b", 1), (2, "c", 1), (3, "d", 2)], SCHEMA), t, ["k"], ["p"])
    writers.drop_groups_append(spark.createDataFrame([(1, "e", 1), (1, "e", 1), (3, "f", 2), (4, "g", 3)], SCHEMA), t, ["k"], ["p"])
    assert rows(spark, t) == [(1, "e", 1), (1, "e", 1), (2, "c", 1), (3, "f", 2), (4, "g", 3)]


def test_snapshot_removes_missing_ids_but_merge_keeps_them(spark, db):
    snap, merged = f"{db}.snap", f"{db}.merged"
    first = spark.createDataFrame([(1, "a", 1), (2, "b", 1)], SCHEMA)
    second = spark.createDataFrame([(1, "a2", 1)], SCHEMA)
    writers.refresh_snapshot(first, snap)
    writers.refresh_snapshot(second, snap)
    writers.merge_into(first, merged, ["k"], ["p"])
    writers.merge_into(second, merged, ["k"], ["p"])
    assert rows(spark, snap) == [(1, "a2", 1)]
    assert rows(spark, merged) == [(1, "a2", 1), (2, "b", 1)]


def test_create_only_fails_when_table_exists(spark, db):
    t = f"{db}.once"
    df = spark.createDataFrame([(1, "a", 1)], SCHEMA)
    writers.create_table(df, t)
    with pytest.raises(Exception):
        writers.create_table(spark.createDataFrame([(2, "b", 1)], SCHEMA), t)
    assert rows(spark, t) == [(1, "a", 1)]


def test_filter_on_many_partitions(spark):
    df = spark.range(12_000).selectExpr("if(id = 7, null, id) as a", "id % 3 as b")
    assert df.where(writers.partition_filter(["a"], [(None,), *[(i,) for i in range(10_000)]])).count() == 10_000
    assert df.where(writers.partition_filter(["a", "b"], [(i, i % 3) for i in range(10_000)] + [(None, 1)])).count() == 10_000
    assert df.where(writers.partition_filter(["a"], [])).count() == 0


def test_replacing_the_null_group_leaves_one_copy(spark):
    table = f"null_group_{uuid.uuid4().hex[:8]}"
    rows = spark.createDataFrame([(None, "a", 1), (2020, "a", 2)], "season int, name string, points int")
    writers.replace_groups(rows, table, ["season"], ["season"])
    newer = spark.createDataFrame([(None, "a", 5)], "season int, name string, points int")
    writers.replace_groups(newer, table, ["season"], ["season"])
    assert sorted(r["points"] for r in spark.table(table).collect()) == [2, 5]
    spark.sql(f"DROP TABLE {table}")
