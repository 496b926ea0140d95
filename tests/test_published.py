"""Published jobs replace their catalog table on every run."""

from __future__ import annotations

import datetime as dt

import pytest

from paddock import jobs, published


def rows(df):
    return sorted(map(str, df.collect()))


@pytest.mark.parametrize(
    "name, table",
    [
        ("ingest_results", "processed.results"),
        ("driver_standings", "presentation.driver_standings"),
        ("calculated_results", "presentation.calculated_results"),
        ("results_delivery_audit", "audits.results_delivery_audit"),
    ],
)
def test_rerun_replaces_the_table(spark, sf0001, name, table):
    first = getattr(published, name)(spark, sf0001)
    again = getattr(published, name)(spark, sf0001)
    expected = rows(getattr(jobs, name)(spark, sf0001))
    # The stored table may also have columns that divide its files.
    assert expected and rows(spark.table(table).select(*again.columns)) == rows(again) == expected
    assert rows(first) == expected


def test_load_time_is_stamped(spark, sf0001):
    published.ingest_circuits(spark, sf0001, dt.datetime(2026, 8, 1, 12))
    stamps = spark.table("processed.circuits").selectExpr("date_format(ingestion_date, 'yyyy-MM-dd HH') as t").distinct()
    assert [r["t"] for r in stamps.collect()] == ["2026-08-01 12"]


def test_failed_run_leaves_the_table(spark, sf0001):
    before = rows(published.ingest_circuits(spark, sf0001))
    with pytest.raises(Exception, match="made up"):
        published.published(spark.range(1).selectExpr("raise_error('made up')"), published.PROCESSED, "circuits")
    assert rows(spark.table("processed.circuits")) == before


def test_an_empty_result_makes_an_empty_table(spark):
    empty = published.published(spark.range(0).selectExpr("id", "'x' as name"), published.AUDITS, "nothing")
    assert empty.columns == ["id", "name"] and empty.count() == 0
