"""Join and count building blocks of the pipelines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_dimension(left: DataFrame, right: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Inner equi-join of a fact with a dimension; null or unknown keys drop.

    No side is forced into a broadcast. Spark broadcasts the dimension only
    when its estimated size, and under adaptive execution its measured
    size, is under the broadcast threshold, and uses a shuffle join (with
    skew splitting for hot keys) beyond it.
    """
    return left.join(right, key, "inner")


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys stored more than once, with their row counts (null is a value)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count")).where(F.col("row_count") > 1)


def count_rows(df: DataFrame, group: Sequence[str], name: str = "row_count") -> DataFrame:
    return df.groupBy(*group).agg(F.count(F.lit(1)).alias(name))
