"""Gapless global row numbers without gathering rows in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import written

_WITHIN_PARTITION = (1 << 33) - 1


def with_row_numbers(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Number the rows from 0 in the given order.

    Rows are range-partitioned and sorted; a row's number is its place in its
    partition plus the rows of the partitions before. Rows that agree in the
    whole order may swap numbers. They are told apart for the partitioning, so
    that many equal rows do not end up in one task.
    """
    part, place, before, tie = (f"{name}_{x}" for x in ("part", "place", "before", "tie"))
    sorted_rows = df.withColumn(tie, F.monotonically_increasing_id())
    sorted_rows = sorted_rows.repartitionByRange(*order, tie).sortWithinPartitions(*order, tie).drop(tie)
    placed = written(
        sorted_rows.withColumns(
            {part: F.spark_partition_id(), place: F.monotonically_increasing_id().bitwiseAND(F.lit(_WITHIN_PARTITION))}
        ),
        "numbered",
    )
    # One row per partition, so few enough to broadcast.
    counts = placed.groupBy(part).agg(F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(part, F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias(before))
    return placed.join(F.broadcast(offsets), part).withColumn(name, F.col(before) + F.col(place)).drop(part, place, before)
