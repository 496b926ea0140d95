"""Near vectors against all cosines of a label, on random vectors with planted copies."""

from __future__ import annotations

import numpy as np
import pytest

from paddock.llm import vectors

SCHEMA = "vec_id long, embedding array<float>, label int, cell string, node int"


def planted(seed: int) -> list[tuple]:
    """Unrelated vectors, a tight and a loose group, and copies of one vector."""
    rng = np.random.default_rng(seed)
    made = [rng.normal(size=(600, 24))]
    for size, noise in ((300, 0.05), (200, 0.2)):
        made.append(rng.normal(size=24) + noise * rng.normal(size=(size, 24)))
    made.append(np.repeat(rng.normal(size=(1, 24)), 50, 0))
    made = np.concatenate(made).astype(np.float32)
    return [(i, v.tolist(), int(rng.integers(2)), "x", 0) for i, v in enumerate(made)]


def brute_force(rows: list[tuple], similarity: float) -> dict[int, tuple[int, int]]:
    units = np.array([r[1] for r in rows], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in rows])
    linked = (units @ units.T >= similarity) & (labels[:, None] == labels)
    root = np.arange(len(rows))
    for _ in rows:
        root = np.where(linked, root, len(rows)).min(1)
    return {r[0]: (int(n) - 1, int(rows[k][0])) for r, n, k in zip(rows, linked.sum(1), root)}


@pytest.mark.parametrize("block", [1024, 64])
def test_near_vectors_find_the_links_of_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)
    rows = planted(4)
    expected = brute_force(rows, 0.93)
    got = {r["vec_id"]: r for r in vectors.near_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert set(got) == set(expected)
    # None that is not there, and nearly all that are.
    assert all(got[i]["n_links"] <= n for i, (n, _) in expected.items())
    assert sum(r["n_links"] for r in got.values()) >= 0.95 * sum(n for n, _ in expected.values())
    assert np.mean([got[i]["component_id"] == root for i, (_, root) in expected.items()]) >= 0.98
    assert all(r["kept"] == (r["vec_id"] == r["component_id"]) for r in got.values())


def test_vectors_that_link_with_nothing(spark):
    same = [1.0, 2.0]
    rows = [
        (1, same, 1), (2, same, 1), (2, same, 1), (3, same, 2), (4, same, None), (5, None, 1), (6, [], 1), (7, [0.0, 0.0], 1),
        (8, [1.0, None], 1), (9, [1.0, float("nan")], 1), (10, [1.0, float("inf")], 1), (11, [1.0, 2.0, 0.0], 1), (None, same, 2),
    ]
    df = spark.createDataFrame([(*r, "x", 0) for r in rows], SCHEMA)
    got = sorted((r["vec_id"] or 0, r["n_links"], r["component_id"], r["kept"]) for r in vectors.near_vectors(df).collect())
    assert got == [(0, 1, 3, False), (1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), (3, 1, 3, True)] + [(i, 0, i, True) for i in range(4, 12)]
    assert vectors.near_vectors(df.limit(0)).count() == 0
    assert vectors.near_vectors(df.where("vec_id in (5, 7)")).count() == 2
