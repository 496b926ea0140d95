"""Shuffled shards of equal row counts whose contents can be computed.

Rows are numbered globally, and a Feistel network permutes the numbers. The
permuted number gives a row's shard and its slot there, so any reader that
knows the seed can tell where row i went, or which row a slot holds.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .numbering import with_row_numbers
from .tokens import mix

ROUNDS = 6


def permute(numbers: np.ndarray, rows: int, seed: int, inverse: bool = False) -> np.ndarray:
    """A pseudo-random permutation of range(rows), applied to some of its numbers.

    The network works on pairs (left, right) of a grid that is hardly larger
    than ``rows``; numbers that leave the range walk on until they are back.
    """
    width = max(1, math.isqrt(max(rows - 1, 0)) + 1)
    out = np.array(numbers, np.int64)
    walking = np.ones(len(out), bool)
    while walking.any():
        left, right = np.divmod(out[walking], width)
        for step in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            source = right if step % 2 == 0 else left
            move = (mix(source, seed * ROUNDS + step) % np.uint64(width)).astype(np.int64) * (-1 if inverse else 1)
            if step % 2 == 0:
                left = (left + move) % width
            else:
                right = (right + move) % width
        out[walking] = left * width + right
        walking = out >= rows
    return out


def sharded(df: DataFrame, order: list[str], shards: int = 40, seed: int = 1, stretch: int | None = None) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (from 0, without gaps) to every row.

    Shards differ by one row at most. The result depends on the rows, the
    order and the seed, not on how the input is stored; rows that agree in the
    whole order may trade places. Nulls are values like others. An empty table
    stays empty. Columns named shard or slot are replaced.

    With ``stretch``, rows are shuffled only within so many slots of all
    shards, and these follow each other in the given order. Stretch k is
    permuted with seed + k.
    """
    numbered = with_row_numbers(df.drop("shard", "slot"), order, "shard_row")
    rows = numbered.count()
    size = stretch * shards if stretch else max(rows, 1)

    @F.pandas_udf("long")
    def permuted(numbers: pd.Series) -> pd.Series:
        rest, out = numbers.to_numpy(), np.zeros(len(numbers), np.int64)
        for k in np.unique(rest // size):
            here = rest // size == k
            out[here] = k * size + permute(rest[here] - k * size, min(size, rows - k * size), seed + int(k))
        return pd.Series(out)

    return (
        numbered.withColumn("shard_row", permuted("shard_row"))
        .withColumns({"shard": (F.col("shard_row") % shards).cast("int"), "slot": F.floor(F.col("shard_row") / shards).cast("long")})
        .drop("shard_row")
    )
