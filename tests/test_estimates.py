"""Sketch estimates stay within their stated error of the exact answers."""

from __future__ import annotations

import numpy as np

from paddock import jobs
from paddock.plans import laps, marts

from .conftest import duck, oracle, to_pandas


def test_distinct_estimates(spark, sf001):
    got = to_pandas(jobs.approx_distinct_drivers(spark, sf001)).set_index("race_year")
    exact = oracle(sf001, marts.EXACT_DISTINCT_DRIVERS_SQL).set_index("race_year")
    assert sorted(got.index) == sorted(exact.index)
    for col in ("drivers_est", "races_est"):
        for year, n in exact[col].items():
            est = got.loc[year, col]
            if n < 100:
                assert est == n
            else:
                assert abs(est - n) <= 0.05 * n


def test_quantiles_within_rank_error(spark, sf001):
    got = to_pandas(jobs.lap_time_quantiles(spark, sf001)).set_index("circuit_id")
    con = duck(sf001)
    exact = con.execute(laps.LAP_TIME_QUANTILE_COUNTS_SQL).df().set_index("circuit_id")
    values = con.execute(laps.LAP_TABLES_SQL + "SELECT ra.circuit_id, l.lap_ms FROM cur_laps l JOIN cur_races ra ON l.race_id = ra.race_id WHERE l.lap_ms IS NOT NULL").df()
    assert sorted(got.index) == sorted(exact.index)
    for circuit, group in values.groupby("circuit_id"):
        v = np.sort(group["lap_ms"].to_numpy())
        n = len(v)
        assert got.loc[circuit, "laps"] == n
        for name, q in (("p05", 0.05), ("p50", 0.5), ("p95", 0.95)):
            x = got.loc[circuit, name]
            lo, hi = np.searchsorted(v, x, "left") + 1, np.searchsorted(v, x, "right")
            assert hi >= lo, "quantile must be a value of the data"
            assert min(abs(r - q * n) for r in (lo, hi)) <= 0.01 * n or lo <= q * n <= hi


def test_frequent_drivers(spark, sf001):
    got = to_pandas(jobs.frequent_lap_drivers(spark, sf001))
    exact = oracle(sf001, laps.FREQUENT_LAP_DRIVERS_SQL)
    assert sorted(got["driver_id"]) == sorted(exact["driver_id"])
    merged = got.merge(exact, on="driver_id")
    assert (merged["laps_est_x"] == merged["laps_est_y"]).all()
