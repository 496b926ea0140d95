"""Exact nearest vectors by inner product, term at a time.

Vectors are scaled to whole numbers. Candidates are packed into blocks that
hold, for each dimension, the rows with a weight there and the weights. A query
goes through its own non-zero dimensions and adds weight times weight into a
dense array of scores, one per row of the block. The best of each block are
selected by partition and merged over all blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .store import written

CANDIDATES = 8192
QUERIES = 512


def _packed(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of one length in blocks of at most ``rows``."""

    def pack(batches):
        held: dict[int, list[tuple[int, int, np.ndarray]]] = {}

        def block(length, part):
            return pa.RecordBatch.from_arrays(
                [
                    pa.array([length], pa.int32()),
                    pa.array([np.array([x[k] for x in part], np.int64).tobytes() for k in (0,)], pa.binary()),
                    pa.array([np.array([x[1] for x in part], np.int64).tobytes()], pa.binary()),
                    pa.array([np.stack([x[2] for x in part]).tobytes()], pa.binary()),
                ],
                ["length", "rows", "ids", "weights"],
            )

        for batch in batches:
            for row, key, vector in zip(batch["row"].to_pylist(), batch["vec_id"].to_pylist(), batch["vector"].to_pylist()):
                part = held.setdefault(len(vector), [])
                part.append((row, key, np.array(vector, np.int64)))
                if len(part) == rows:
                    yield block(len(vector), held.pop(len(vector)))
        for length, part in held.items():
            yield block(length, part)

    return vectors.mapInArrow(pack, "length int, rows binary, ids binary, weights binary")


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """The places of the k highest scores, ties to smaller ids."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        among = np.flatnonzero(scores >= least)
    else:
        among = np.arange(len(scores))
    return among[np.lexsort((ids[among], -scores[among]))][:k]


def nearest(vectors: DataFrame, is_query: str, k: int = 10, scale: int = 1024) -> DataFrame:
    """Each query's k highest inner products over all other rows.

    ``vectors`` has vec_id and embedding; ``is_query`` is a condition on
    vec_id. Components become floor(scale * x). Returns query_id, rank, vec_id
    and score, ties to smaller vec_id. Vectors that are null or hold a null or
    non-finite component take no part, as do rows without vec_id; vectors of
    another length than the query's are not compared with it. A repeated row
    is a row of its own: a candidate for its twin, and a query itself.
    """
    sound = "embedding is not null and vec_id is not null and forall(embedding, x -> x is not null and not isnan(x) and abs(double(x)) < double('infinity'))"
    whole = written(
        vectors.where(sound).select(
            F.monotonically_increasing_id().alias("row"),
            F.col("vec_id").cast("long").alias("vec_id"),
            F.expr(f"transform(embedding, x -> cast(floor({scale} * double(x)) as bigint))").alias("vector"),
        ),
        "vectors",
    )
    queries = written(_packed(whole.where(is_query), QUERIES), "queries")
    blocks = _packed(whole, CANDIDATES)

    def score(batches):
        for batch in batches:
            for line in batch.to_pylist():
                rows, ids, own_rows, own_ids = (np.frombuffer(line[x], np.int64) for x in ("rows", "ids", "query_rows", "query_ids"))
                weights = np.frombuffer(line["weights"], np.int64).reshape(len(ids), -1)
                postings = [(at := np.flatnonzero(column), column[at]) for column in weights.T]
                found = []
                for row, key, query in zip(own_rows, own_ids, np.frombuffer(line["query_weights"], np.int64).reshape(len(own_ids), -1)):
                    scores = np.zeros(len(ids), np.int64)
                    for term in np.flatnonzero(query):
                        at, weight = postings[term]
                        scores[at] += query[term] * weight
                    others = np.flatnonzero(rows != row)
                    best = others[_best(scores[others], ids[others], k)]
                    found += [(row, key, ids[i], scores[i]) for i in best]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([x[i] for x in found], pa.int64()) for i in range(4)], ["query_row", "query_id", "vec_id", "score"]
                )

    # Every block of queries meets every block of candidates of its length.
    asked = queries.select("length", *[F.col(x).alias(f"query_{x}") for x in ("rows", "ids", "weights")])
    scored = blocks.join(asked, "length").mapInArrow(score, "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")
