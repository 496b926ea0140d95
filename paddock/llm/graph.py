"""Connected components of a graph given by its edges, in DataFrame steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .store import written


def _with_least(pairs: DataFrame) -> DataFrame:
    """Each (u, v) with the least v of its u."""
    least = pairs.groupBy("u").agg(F.min("v").alias("least"))
    return pairs.join(least, "u")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node on an edge (a, b); the root is the least
    node of the component and its own root.

    Alternates the two star operations of Kiveris et al.: link a node's larger
    neighbours to its least neighbour, then its smaller ones. The number of
    edges never grows, and the loop ends when a pass changes nothing, after a
    number of passes that is logarithmic in practice. Nulls link nothing.
    """
    pairs = written(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "edges"
    )
    before = None
    while True:
        digest = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if digest == before or digest[0] == 0:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
                pairs.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
            )
        before = digest
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_least(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "least").alias("v")).distinct()
        small = _with_least(large)
        pairs = written(
            small.where("v <> least").select(F.col("v").alias("u"), F.col("least").alias("v"))
            .unionByName(small.select("u", F.col("least").alias("v")))
            .distinct(),
            "edges",
        )
