"""Saved tables and views of the season summary."""

from __future__ import annotations

from paddock import jobs
from paddock.plans import marts

from .conftest import assert_same_rows, oracle, to_pandas


def test_external_files_outlive_drop(spark, sf001):
    assert_same_rows(to_pandas(jobs.managed_and_external_tables(spark, sf001)), oracle(sf001, marts.DRIVER_SEASON_SUMMARY_SQL))


def test_lookup_through_views(spark, sf001):
    assert_same_rows(to_pandas(jobs.driver_summary_lookup(spark, sf001)), oracle(sf001, marts.DRIVER_SUMMARY_LOOKUP_SQL))


def test_lookup_is_exact_text(spark, sf001):
    name = jobs.driver_summary_lookup(spark, sf001).first()["driver_name"]
    assert jobs.driver_summary_lookup(spark, sf001, name.upper() if name != name.upper() else name.lower()).count() == 0
