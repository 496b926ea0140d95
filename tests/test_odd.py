"""The reference-SQL comparisons again, on the small copy of the tables with
nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from paddock import jobs

from . import test_asof, test_laps_audits, test_marts
from .conftest import assert_same_rows, data_root, oracle, to_pandas

CASES = test_marts.CASES + test_marts.ORDERED + test_laps_audits.CASES + [
    c for c in test_asof.CASES if c[0] not in ("results_batch_upsert", "pit_stops_batch_upsert", "qualifying_batch_upsert", "lap_times_batch_overwrite")
]


@pytest.fixture(scope="module")
def odd() -> str:
    path = os.path.join(data_root(), "odd")
    if not os.path.isdir(path):
        pytest.skip("no odd tables")
    return path


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_odd_rows(spark, odd, name, sql):
    assert_same_rows(to_pandas(getattr(jobs, name)(spark, odd)), oracle(odd, sql))
