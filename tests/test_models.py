"""Teammate networks against a brute-force union-find; models against their
accuracy requirements on held-out seasons."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from paddock import jobs
from paddock.plans import ingest, models, network

from .conftest import oracle, to_pandas


def test_components_match_union_find(spark, sf001):
    got = to_pandas(jobs.teammate_network_components(spark, sf001))
    cur = oracle(sf001, ingest.CURRENT_RESULTS_SQL)
    cur = cur[cur.driver_id.notna() & cur.constructor_id.notna()]
    parent = {int(d): int(d) for d in cur.driver_id}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for _, g in cur.groupby(["race_id", "constructor_id"]):
        ids = [int(d) for d in g.driver_id]
        for d in ids[1:]:
            a, b = find(ids[0]), find(d)
            parent[max(a, b)] = min(a, b)
    members: dict[int, list[int]] = {}
    for d in parent:
        members.setdefault(find(d), []).append(d)
    expected = {d: (min(m), len(m)) for m in members.values() for d in m}
    assert {int(r.driver_id): (int(r.component_id), int(r.size)) for r in got.itertuples()} == expected


def auc(labels: np.ndarray, scores: np.ndarray) -> float:
    order = np.argsort(scores, kind="mergesort")
    ranks = np.empty(len(scores))
    ranks[order] = np.arange(1, len(scores) + 1)
    for s in np.unique(scores):
        tie = scores == s
        ranks[tie] = ranks[tie].mean()
    pos = labels.sum()
    neg = len(labels) - pos
    return (ranks[labels == 1].sum() - pos * (pos + 1) / 2) / (pos * neg)


def test_edges_are_computed_once_for_all_rounds(spark):
    computed = spark.sparkContext.accumulator(0)

    def counted(x):
        computed.add(1)
        return x

    # A chain, whose smallest id needs several rounds to reach the end.
    edges = spark.range(1, 10, 1, 1).select(F.udf(counted, "bigint")("id").alias("src"), (F.col("id") + 1).alias("dst"))
    edges = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    labels = network.connected_components(spark.range(1, 11), edges)
    assert {tuple(r) for r in labels.collect()} == {(i, 1) for i in range(1, 11)}
    assert computed.value == 18


def test_points_model_auc(spark, sf001):
    scored = to_pandas(jobs.points_finish_model(spark, sf001))
    cur = oracle(sf001, ingest.CURRENT_RESULTS_SQL)[["result_id", "points"]]
    joined = scored.merge(cur, on="result_id")
    assert len(joined) == len(scored) > 0
    assert ((scored.probability >= 0) & (scored.probability <= 1)).all()
    assert auc((joined.points > 0).to_numpy().astype(int), joined.probability.to_numpy()) >= 0.60


def test_forecast_beats_constant(spark, sf001):
    out = to_pandas(jobs.finish_position_forecast(spark, sf001))
    done = out[out.position.notna()]
    err = np.abs(done.predicted_position - done.position).mean()
    constant = np.abs(done.position.mean() - done.position).mean()
    assert err < constant


@pytest.mark.parametrize("model", [models.points_finish_model, models.finish_position_forecast])
def test_features_are_computed_once_for_training_and_scoring(spark, model):
    computed = spark.sparkContext.accumulator(0)

    def counted(x):
        computed.add(1)
        return x

    entries = spark.range(0, 60, 1, 2).select(
        F.col("id").alias("result_id"), (F.col("id") % 7).alias("race_id"), F.col("id").alias("driver_id"),
        (F.col("id") % 3 + 2018).alias("race_year"), (F.col("id") % 2).cast("double").alias("points"),
        (F.col("id") % 20 + 1).cast("int").alias("position"), F.lit(1).alias("grid"),
        *[F.udf(counted, "double")(F.col("id").cast("double")).alias(name) if name == "start_slot" else F.rand(3).alias(name) for name in models.FEATURES],
    )
    assert len(model(entries).collect()) == 20
    assert computed.value == 60
