"""Versioning and deduplication operators.

Deliveries re-send rows. The current state of a keyed feed is, per key, the
row of the latest delivery; rows that agree in key and delivery are copies,
so any one of them may stand for the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RN = "__paddock_rn"


def reject_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows carrying every required key value."""
    if not required:
        return df
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def missing_any(required: Sequence[str]) -> Column:
    """True for rows lacking at least one required key value."""
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return cond


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the first under ``order``.

    A ``row_number() == 1`` filter lets Spark insert a partial group limit
    before the shuffle, so only each task's best row per key is exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)


def latest_per_key(df: DataFrame, keys: Sequence[str], version: str = "file_date") -> DataFrame:
    """Current state of a delivered feed: per key the row with the greatest
    ``version``. Copies within one delivery collapse to one row."""
    return keep_first(df, keys, [F.col(version).desc_nulls_last()])


def latest_as_of(df: DataFrame, keys: Sequence[str], as_of: str | None, version: str = "file_date") -> DataFrame:
    """:func:`latest_per_key` over deliveries up to ``as_of`` (all when None)."""
    if as_of is not None:
        df = df.where(F.col(version) <= F.lit(as_of))
    return latest_per_key(df, keys, version)


def highest_per_group(df: DataFrame, group: Sequence[str], by: str) -> DataFrame:
    """Per group with every group column non-null, keep only the row with
    the greatest ``by``; rows with a null group column all stay."""
    complete = F.lit(True)
    for c in group:
        complete = complete & F.col(c).isNotNull()
    w = Window.partitionBy(*group)
    top = "__paddock_top"
    return (
        df.withColumn(top, F.max(F.when(complete, F.col(by))).over(w))
        .where(~complete | (F.col(by) == F.col(top)))
        .drop(top)
    )
