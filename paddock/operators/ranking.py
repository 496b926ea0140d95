"""Ranking operators: ties share a rank and the next rank skips.

Descending orders put null last, so a null total ranks below every number
and nulls tie with each other.

A rank is one more than the number of rows with a better score. Rows are
therefore counted by score first, and running totals over the different scores
are joined back to the rows. No task sees all rows of a group at once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(order: Sequence[str], descending: bool) -> list[Column]:
    return [F.col(c).desc_nulls_last() if descending else F.col(c).asc_nulls_last() for c in order]


def _with_rank(df: DataFrame, ranks: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Join ranks back to the rows with the same score; null is a score."""
    ranks = ranks.select(*[F.col(c).alias(f"__{c}") for c in keys], name)
    same = F.lit(True)
    for c in keys:
        same = same & df[c].eqNullSafe(ranks[f"__{c}"])
    return df.join(ranks, same).drop(*[f"__{c}" for c in keys])


def rank_in_group(df: DataFrame, partition: Sequence[str], order: Sequence[str], name: str = "rank", descending: bool = True) -> DataFrame:
    """``rank()`` within each partition group by the ``order`` columns."""
    keys = [*partition, *order]
    scores = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    ahead = Window.partitionBy(*partition).orderBy(*_order(order, descending)).rowsBetween(Window.unboundedPreceding, -1)
    rank = (F.coalesce(F.sum("__rows").over(ahead), F.lit(0)) + 1).cast("int")
    return _with_rank(df, scores.withColumn(name, rank), keys, name)


def rank_global(df: DataFrame, by: str, width: float, name: str = "rank") -> DataFrame:
    """``rank()`` over all rows by one numeric column, the greatest first.
    Running totals are computed side by side for ranges of scores, each
    ``width`` wide; choose it so that there are some dozens of ranges."""
    scores = df.groupBy(by).agg(F.count(F.lit(1)).alias("__rows")).withColumn("__range", F.floor(F.col(by) / width))
    ahead = Window.partitionBy("__range").orderBy(*_order([by], True)).rowsBetween(Window.unboundedPreceding, -1)
    # One row for each range.
    higher = Window.orderBy(F.col("__range").desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = scores.groupBy("__range").agg(F.sum("__rows").alias("__total"))
    ranges = ranges.select(F.col("__range").alias("__same"), F.coalesce(F.sum("__total").over(higher), F.lit(0)).alias("__higher"))
    rank = (F.col("__higher") + F.coalesce(F.sum("__rows").over(ahead), F.lit(0)) + 1).cast("int")
    ranks = scores.join(ranges, F.col("__range").eqNullSafe(F.col("__same"))).withColumn(name, rank)
    return _with_rank(df, ranks, [by], name)


def top_ranks(ranked: DataFrame, bound: int, column: str = "rank") -> DataFrame:
    """Rows ranked better than ``bound`` (``rank < bound``), ties included."""
    return ranked.where(F.col(column) < F.lit(bound))
