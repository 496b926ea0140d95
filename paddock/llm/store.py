"""Tables that one run writes for itself, and fixed-size histograms."""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import run_folder

# Buckets per histogram slice; one slice is one row while counts are added up.
SLICE = 1 << 16


def written(df: DataFrame, label: str) -> DataFrame:
    """Write a result to the shared checkpoint folder and read it back, so that
    later steps neither repeat the work nor depend on the executors that did it."""
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def histogram(df: DataFrame, hashes: Callable[[pa.RecordBatch], Iterator[np.ndarray]], width: int) -> np.ndarray:
    """Count 64-bit hashes by their leading bits into ``width`` buckets (a
    multiple of SLICE and a power of two).

    Every task adds up its own counts and sends them in slices, so the shuffle
    carries a fixed number of bytes per task and the driver receives ``width``
    counters, whatever the size of the input.
    """
    shift = np.uint64(64 - int(width).bit_length() + 1)

    def count(batches):
        counts = np.zeros(width, np.uint32)
        for batch in batches:
            for part in hashes(batch):
                counts += np.bincount((part >> shift).astype(np.int64), minlength=width).astype(np.uint32)
        slices = [(i, counts[i * SLICE : (i + 1) * SLICE]) for i in range(width // SLICE)]
        slices = [(i, zlib.compress(part.tobytes(), 1)) for i, part in slices if part.any()]
        yield pa.RecordBatch.from_arrays(
            [pa.array([i for i, _ in slices], pa.int32()), pa.array([part for _, part in slices], pa.binary())], ["slice", "counts"]
        )

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, part in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist()):
                sums[i] = sums.get(i, np.uint64(0)) + np.frombuffer(zlib.decompress(part), np.uint32).astype(np.uint64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int32()), pa.array([zlib.compress(x.tobytes(), 1) for x in sums.values()], pa.binary())], ["slice", "counts"]
        )

    total = np.zeros(width, np.uint64)
    parts = df.mapInArrow(count, "slice int, counts binary").repartition(width // SLICE, "slice")
    for row in parts.mapInArrow(add, "slice int, counts binary").collect():
        total[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = np.frombuffer(zlib.decompress(row["counts"]), np.uint64)
    return total
