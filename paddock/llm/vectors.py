"""Groups of vectors that point almost the same way.

Spherical k-means divides the directions into cells, and cosines are computed
between the vectors of a cell, block by block. Vectors near a border would miss
neighbours, so each one also takes part in the cell it is second nearest to.

Large groups of near copies need no comparison among themselves: vectors within
half the linking angle of their cell's centre, its core, are all linked with one
another. Exact copies count once, with their number. So neither kind of group
costs more than its size, and only links that lead out of a core are compared.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import components
from .store import written

# Numbers (rows times dimensions) that the cells are fitted on at most.
SAMPLE_VALUES = 1 << 22
# Sampled vectors for each cell.
SAMPLE_ROWS = 16
FIT_PASSES = 6
# Vectors that are compared with one another at once.
BLOCK = 1024


def _units(column: pa.ChunkedArray | pa.Array, width: int = 0) -> np.ndarray:
    """Vectors scaled to length 1, one per row, filled up with zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    lengths = column.value_lengths().to_numpy(zero_copy_only=False)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    rows = np.repeat(np.arange(len(lengths)), lengths)
    out = np.zeros((len(lengths), max(width, lengths.max(initial=0))))
    out[rows, np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    out /= np.abs(out).max(1, keepdims=True)
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def fit_cells(sample: np.ndarray, cells: int, similarity: float) -> np.ndarray:
    """Centres of at most ``cells`` cells for a sample of unit vectors. Centres
    that are as similar as near copies become one, so that a large group of
    near copies is not cut up."""
    sample = np.unique(sample, axis=0)
    centres = sample[np.random.default_rng(0).choice(len(sample), min(cells, len(sample)), replace=False)]

    def moved(centres):
        sums = np.zeros_like(centres)
        nearest = np.concatenate([(part @ centres.T).argmax(1) for part in np.array_split(sample, len(sample) // BLOCK + 1)])
        np.add.at(sums, nearest, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        return np.where(length > 1e-9, sums / np.maximum(length, 1e-9), centres)

    for _ in range(FIT_PASSES):
        centres = moved(centres)
    apart: list[int] = []
    for i, centre in enumerate(centres):
        if not apart or (centres[apart] @ centre).max() < similarity:
            apart.append(i)
    return moved(centres[apart])


def _compared(group: pa.Table, similarity: float) -> pa.Table:
    """Links between the vectors of one or two blocks of a cell: per vector the
    number of linked vectors and one node that all linked ones share."""
    cell, other, block, copies, part, node = (group[c].to_numpy() for c in ("cell", "other", "block", "copies", "part", "node"))
    units = _units(group["embedding"])
    linked = units @ units.T >= similarity
    if group["low"][0].as_py() == group["high"][0].as_py():
        np.fill_diagonal(linked, False)
    else:
        linked &= block[:, None] != block
    # A pair that shares both cells counts in the first of them.
    linked &= (other[:, None] != other) | (other < 0) | (other > cell)
    rows = np.flatnonzero(linked.any(1))
    linked = linked[np.ix_(rows, rows)]
    label = part[rows]
    while len(rows):
        least = np.minimum(label, np.where(linked, label, np.iinfo(np.int64).max).min(1))
        if (least == label).all():
            break
        label = least
    return pa.table({"node": node[rows], "links": linked @ copies[rows], "a": part[rows], "b": label})


def near_vectors(vectors: DataFrame, similarity: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine reaches ``similarity``, and keep
    one of each group.

    Returns one row per row of ``vectors`` (vec_id, embedding, label): vec_id,
    n_links (other vectors linked with it), component_id (the least vec_id that
    links reach) and kept (whether it is that one). No link is reported below
    the threshold; a link between two vectors that share neither of their two
    nearest cells is missed.

    Vectors that are null, empty or zero, or hold null or non-finite components,
    link with nothing, as do rows without a label and vectors of different
    length. A repeated row is a vector of its own. Without vec_id a row still
    links, but names no group; it is not kept. No input gives no rows.
    """
    context = vectors.sparkSession.sparkContext
    sound = F.expr(
        "label is not null and embedding is not null and exists(embedding, x -> x <> 0)"
        " and forall(embedding, x -> x is not null and not isnan(x) and abs(double(x)) < double('infinity'))"
    )
    keys = [F.when(sound, F.xxhash64("label", "embedding", F.lit(seed))).alias(f"key{seed}") for seed in (1, 2)]
    keyed = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding", *keys)
    usable = keyed.where("key1 is not null")

    rows, width = usable.agg(F.count(F.lit(1)), F.max(F.size("embedding"))).first()
    if not rows:
        return vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.lit(0).cast("long").alias("n_links")).selectExpr(
            "vec_id", "n_links", "vec_id as component_id", "vec_id is not null as kept"
        )
    # Comparisons and assignments grow alike if the cells grow with the root of the rows.
    cells = min(math.ceil(2 * rows**0.5), SAMPLE_VALUES // width // SAMPLE_ROWS + 1)
    sample = usable.select("embedding").sample(min(1.0, SAMPLE_ROWS * cells / rows), seed=0).toArrow()["embedding"]
    if not len(sample):
        sample = usable.select("embedding").limit(1).toArrow()["embedding"]
    centres = context.broadcast(fit_cells(_units(sample), cells, similarity))
    core = math.cos(math.acos(similarity) / 2) + 1e-12

    def place(batches):
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, len(b), BLOCK)):
            centre = centres.value
            units = _units(batch["embedding"], centre.shape[1])
            cosines = units[:, : centre.shape[1]] @ centre.T
            own = cosines.argmax(1)
            inner = cosines.max(1) >= core
            cosines[np.arange(len(own)), own] = -2
            second = np.where(inner | (len(centre) == 1), -1, cosines.argmax(1))
            columns = [*batch.columns, pa.array(own, pa.int32()), pa.array(second, pa.int32()), pa.array(inner)]
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "cell", "other", "core"])

    distinct = usable.groupBy("key1", "key2").agg(
        F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("least"),
    )
    schema = f"key1 long, key2 long, label {vectors.schema['label'].dataType.simpleString()}, embedding {vectors.schema['embedding'].dataType.simpleString()}, copies long, least long, cell int, other int, core boolean"
    placed = distinct.mapInArrow(place, schema).select("*", F.size("embedding").alias("width"), F.monotonically_increasing_id().alias("node"))
    placed = written(placed, "placed")

    where = ["label", "width", "cell"]
    both = F.array(F.struct("cell", "other"), F.struct(F.col("other").alias("cell"), F.col("cell").alias("other")))
    spots = F.inline(F.when(F.col("other") < 0, F.slice(both, 1, 1)).otherwise(both))
    members = placed.select("label", "width", "node", "copies", "core", "embedding", spots)
    sizes = written(
        members.groupBy(*where).agg(
            F.count_if(~F.col("core")).alias("outer"), F.count_if("core").alias("inner"),
            F.sum(F.when(F.col("core"), F.col("copies"))).alias("weight"), F.min(F.when(F.col("core"), F.col("node"))).alias("hub"),
        ),
        "cells",
    )
    # Blocks of outer vectors come first. They meet all blocks, those of the core only them.
    outer, inner = (F.ceil(F.col(c) / BLOCK).cast("int") for c in ("outer", "inner"))
    block = F.when(F.col("core"), outer + F.pmod(F.xxhash64("node"), inner)).otherwise(F.pmod(F.xxhash64("node"), outer)).cast("int")
    dealt = (
        members.join(sizes.where("outer > 0 and outer + inner > 1"), where)
        .withColumns({"block": block, "part": F.when(F.col("core"), F.col("hub")).otherwise(F.col("node"))})
        .withColumn("meets", F.explode(F.sequence(F.lit(0), F.when(F.col("core"), outer).otherwise(outer + inner) - 1)))
        .withColumns({"low": F.least("block", "meets"), "high": F.greatest("block", "meets")})
        .select(*where, "low", "high", "other", "block", "copies", "part", "node", "embedding")
        # Spread the blocks of a large cell over tasks.
        .repartition(*where, "low", "high")
    )
    linked = written(
        dealt.groupBy(*where, "low", "high").applyInArrow(lambda group: _compared(group, similarity), "node long, links long, a long, b long"), "links"
    )
    roots = components(linked.select("a", "b")).withColumnRenamed("node", "part")
    hubs = sizes.where("inner > 0").select(*where, "weight", "hub")
    found = (
        placed.drop("embedding")
        .join(linked.groupBy("node").agg(F.sum("links").alias("links")), "node", "left")
        .join(hubs, where, "left")
        .withColumn("part", F.when(F.col("core"), F.col("hub")).otherwise(F.col("node")))
        .join(roots, "part", "left")
        .select(
            "key1", "key2", "least", F.coalesce("root", "part").alias("root"),
            (F.coalesce("links", F.lit(0)) + F.when(F.col("core"), F.col("weight")).otherwise(F.col("copies")) - 1).alias("n_links"),
        )
    )
    found = written(found, "found")
    named = found.join(found.groupBy("root").agg(F.min("least").alias("component_id")), "root")
    return (
        keyed.select("vec_id", "key1", "key2")
        .join(named.select("key1", "key2", "n_links", "component_id"), ["key1", "key2"], "left")
        .select(
            "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.when(F.col("key1").isNull(), F.col("vec_id")).otherwise(F.col("component_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False)))
    )
