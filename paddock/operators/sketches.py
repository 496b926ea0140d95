"""Mergeable sketches for cheap distinct counts, quantiles and heavy hitters.

All of them aggregate partially inside each task and merge the partial
states after the shuffle, so a group as large as a third of the data never
lands whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# HLL sketch size: 2^15 slots, about 0.6% relative standard error. Small sets
# are kept as lists of hash coupons, which count them exactly.
HLL_LG_K = 15

# Quantile accuracy: the rank error is at most 1 / accuracy of the count.
QUANTILE_ACCURACY = 10_000


def distinct_estimate(df: DataFrame, group: Sequence[str], columns: dict[str, str], lg_k: int = HLL_LG_K) -> DataFrame:
    """Per group, an HLL estimate of the distinct non-null values of each
    column (``{output name: column}``)."""
    aggs = [F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).alias(name) for name, c in columns.items()]
    return df.groupBy(*group).agg(*aggs)


def quantiles(df: DataFrame, group: Sequence[str], column: str, probabilities: dict[str, float], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per group, the exact row count of non-null values and approximate
    quantiles (values of the data) named ``{output name: probability}``."""
    names = list(probabilities)
    q = F.percentile_approx(F.col(column), [probabilities[n] for n in names], accuracy)
    agg = df.where(F.col(column).isNotNull()).groupBy(*group).agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return agg.select(*group, "n", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def heavy_hitters(df: DataFrame, column: str, share: float, name: str = "rows") -> DataFrame:
    """Values holding at least ``share`` of all rows, with their row counts,
    in one pass over the rows: counts are combined inside each task before
    the shuffle, and the total is a scalar subquery summing the per-value
    counts, so no step gathers all values in one task."""
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(name))
    total = counts.select(F.sum(name)).scalar()
    return counts.where(F.col(name) >= F.lit(share) * total)
