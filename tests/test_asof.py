"""State-after-delivery reports agree with their reference SQL."""

from __future__ import annotations

import pytest

from paddock import jobs
from paddock.plans import asof

from .conftest import assert_same_rows, oracle, to_pandas

CASES = [
    ("results_batch_overwrite", asof.RESULTS_BATCH_OVERWRITE_SQL),
    ("results_batch_drop_append", asof.RESULTS_BATCH_OVERWRITE_SQL),
    ("lap_times_batch_overwrite", asof.LAP_TIMES_BATCH_OVERWRITE_SQL),
    ("results_batch_upsert", asof.RESULTS_BATCH_UPSERT_SQL),
    ("pit_stops_batch_upsert", asof.PIT_STOPS_BATCH_UPSERT_SQL),
    ("qualifying_batch_upsert", asof.QUALIFYING_BATCH_UPSERT_SQL),
    ("loaded_batches", asof.LOADED_BATCHES_SQL),
    ("duplicate_result_keys", asof.DUPLICATE_RESULT_KEYS_SQL),
    ("race_results_incremental", asof.RACE_RESULTS_INCREMENTAL_SQL),
    ("race_results_upsert", asof.RACE_RESULTS_UPSERT_SQL),
    ("driver_standings_incremental", asof.DRIVER_STANDINGS_INCREMENTAL_SQL),
    ("team_standings_incremental", asof.TEAM_STANDINGS_INCREMENTAL_SQL),
    ("driver_standings_by_batch", asof.DRIVER_STANDINGS_BY_BATCH_SQL),
    ("delete_wide_rows", asof.DELETE_LATEST_SEASON_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf001, name, sql):
    actual = to_pandas(getattr(jobs, name)(spark, sf001))
    assert_same_rows(actual, oracle(sf001, sql))


def test_delete_one_driver_in_one_delivery_keeps_null_predicates(spark, sf001):
    wide = jobs.race_results_incremental(spark, sf001)
    row = wide.where("driver_name IS NOT NULL").orderBy("result_id").first()
    out = jobs.delete_wide_rows(spark, sf001, mode="delivery", file_date=row["file_date"], driver_name=row["driver_name"])
    expected = wide.where(
        ~((wide.file_date == row["file_date"]) & (wide.driver_name == row["driver_name"])) | wide.driver_name.isNull()
    )
    assert_same_rows(to_pandas(out), to_pandas(expected))
