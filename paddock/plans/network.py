"""Teammate networks: drivers linked when they drove for the same team in
the same race, grouped into connected components.

Each (race, team) group is linked as a star to its smallest driver id rather
than as all pairs, which keeps the edge count linear in the entries however
many cars a team runs. Components are found by min-label propagation with
pointer jumping: every round is a join and a grouped min, and the labels
are checkpointed between rounds so the plan stays short and a lost
executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import session as session_mod


def teammate_edges(results: DataFrame) -> DataFrame:
    """Undirected star edges (src, dst) between teammates of one race."""
    entries = results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull()).select(
        "race_id", "constructor_id", "driver_id"
    )
    anchors = entries.groupBy("race_id", "constructor_id").agg(F.min("driver_id").alias("anchor"))
    star = entries.join(anchors, ["race_id", "constructor_id"]).where(F.col("driver_id") != F.col("anchor"))
    one_way = star.select(F.col("driver_id").alias("src"), F.col("anchor").alias("dst")).distinct()
    return one_way.unionByName(one_way.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, label) where label is the smallest id reachable."""
    session_mod.checkpoint_root(nodes.sparkSession)
    # Every round reads the edges.
    edges = edges.checkpoint()
    labels = nodes.select(F.col("id"), F.col("id").alias("label")).distinct().checkpoint()
    while True:
        from_neighbours = edges.alias("e").join(labels.alias("l"), F.col("e.src") == F.col("l.id")).select(
            F.col("e.dst").alias("id"), F.col("l.label").alias("label")
        )
        spread = labels.unionByName(from_neighbours).groupBy("id").agg(F.min("label").alias("label")).checkpoint()
        # Pointer jumping: adopt the label of one's label.
        target = spread.select(F.col("id").alias("target_id"), F.col("label").alias("target_label"))
        hop = spread.join(target, spread["label"] == target["target_id"], "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("target_label"), F.col("label"))).alias("label")
        )
        new = hop.checkpoint()
        changed = new.alias("n").join(labels.alias("o"), "id").where(F.col("n.label") != F.col("o.label")).limit(1).count()
        labels = new
        if not changed:
            return labels


def teammate_network_components(results: DataFrame) -> DataFrame:
    """Per driver: the smallest driver id of its teammate network and the
    network's size."""
    entries = results.where(F.col("driver_id").isNotNull() & F.col("constructor_id").isNotNull())
    nodes = entries.select(F.col("driver_id").alias("id")).distinct()
    labels = connected_components(nodes, teammate_edges(results))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("driver_id"), F.col("label").alias("component_id"), "size"
    )
