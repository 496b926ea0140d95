"""Find benchmark items inside documents, also when their parts are reordered.

Rolling Karp-Rabin hashes of five words are matched between documents and
items. For each pair that shares one, greedy string tiling marks the longest
common run of words, then the longest among the words still unmarked, and so
on. Tiles never overlap, so the share of the item that they cover does not
depend on the order of its parts. Items too short for a tile are matched as
whole phrases.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import tokens
from .store import histogram, written

# Words in the shortest tile.
TILE = 5
# Share of an item's words that a contaminated document covers.
COVERAGE = 0.5
BUCKETS = 1 << 20


def _grams(batch: pa.RecordBatch, size: int, phrases: tuple[int, ...] = ()):
    """Per block of rows: first row, hashes of word runs, their bounds, word counts.

    Runs have ``size`` words; shorter texts are one run. Runs of as many words
    as ``phrases`` lists follow, block by block.
    """
    for first, last in tokens.blocks(batch["text"]):
        words = tokens.hash_words(batch["text"].slice(first, last - first), tokens.ALPHANUMERIC)
        counts = np.diff(words.bounds)
        yield first, *tokens.shingles(words, size, short=not phrases), counts
        for length in phrases:
            yield first, *tokens.shingles(words, length, short=False), counts


def tiles(places: list[tuple[int, int]], size: int = TILE) -> list[tuple[int, int, int]]:
    """Greedy string tiling: (document word, item word, words) of each tile,
    from the places where runs of ``size`` words agree."""
    runs: list[list[int]] = []
    for shift, at in sorted((a - b, a) for a, b in set(places)):
        if runs and runs[-1][0] == shift and runs[-1][2] == at - 1:
            runs[-1][2] = at
        else:
            runs.append([shift, at, at])
    longest = [(-(last - first + size), first, first - shift) for shift, first, last in runs]
    heapq.heapify(longest)
    in_document, in_item, found = set(), set(), []
    while longest:
        length, a, b = heapq.heappop(longest)
        free = [i for i in range(-length) if a + i not in in_document and b + i not in in_item]
        if len(free) == -length:
            found.append((a, b, -length))
            in_document.update(range(a, a - length))
            in_item.update(range(b, b - length))
            continue
        start = 0
        for k in range(1, len(free) + 1):
            if k == len(free) or free[k] != free[k - 1] + 1:
                if k - start >= size:
                    heapq.heappush(longest, (-(k - start), a + free[start], b + free[start]))
                start = k
    return sorted(found)


def contaminated(documents: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, size: int = TILE) -> DataFrame:
    """(doc_id, text_hash, item_id, coverage, tiles) for every document that covers at
    least that share of an item's words.

    Words are letters, digits and non-ASCII characters, with A-Z in lower case.
    Null texts have no words and match nothing. An item of fewer than ``size``
    words must stand in the document as a whole; its first place is reported. A
    benchmark with items of one or two words names every document that has
    them. A repeated document, or item, is reported
    for each of its rows; null ids are kept. tiles holds (document_word,
    item_word, words), counted from 0. text_hash is the xxhash64 of the text.
    """

    def hashes(batch):
        for _, grams, _, _ in _grams(batch, size):
            yield grams

    def lengths(batches):
        for batch in batches:
            for _, _, _, counts in _grams(batch, size):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(counts[(counts > 0) & (counts < size)]), pa.int32())], ["words"])

    # At most size - 1 different lengths.
    phrases = tuple(sorted(r["words"] for r in benchmark.select("text").mapInArrow(lengths, "words int").distinct().collect()))

    # A bitmap of fixed size keeps word runs that no item has out of the join.
    wanted = documents.sparkSession.sparkContext.broadcast(histogram(benchmark.select("text"), hashes, BUCKETS) > 0)

    def places(batches, keep, id_name, prefix, phrases=()):
        names = ["row", id_name, *(["text_hash"] if prefix == "document" else [])]
        for batch in batches:
            for part, (first, grams, bounds, counts) in enumerate(_grams(batch, size, phrases)):
                at = np.flatnonzero(keep(grams))
                row = np.searchsorted(bounds, at, side="right") - 1
                if part % (len(phrases) + 1):
                    # One place of a phrase covers its item, however often a text has it.
                    _, once = np.unique(np.stack([row.astype(np.uint64), grams[at]]), axis=1, return_index=True)
                    at, row = at[once], row[once]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(grams[at].astype(np.int64)),
                        *[batch[name].take(pa.array(row + first)).cast(pa.int64()) for name in names],
                        pa.array(at - bounds[row], pa.int32()),
                        pa.array(counts[row], pa.int32()),
                    ],
                    ["gram", f"{prefix}_row", *names[1:], f"{prefix}_word", f"{prefix}_words"],
                )

    def in_documents(batches):
        return places(batches, lambda grams: wanted.value[(grams >> np.uint64(44)).astype(np.int64)], "doc_id", "document", phrases)

    def in_items(batches):
        return places(batches, lambda grams: np.ones(len(grams), bool), "item_id", "item")

    row = F.monotonically_increasing_id().alias("row")
    found = documents.select(row, "doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInArrow(
        in_documents, "gram long, document_row long, doc_id long, text_hash long, document_word int, document_words int"
    )
    sought = benchmark.select(row, "item_id", "text").mapInArrow(
        in_items, "gram long, item_row long, item_id long, item_word int, item_words int"
    )
    pairs = found.join(sought, "gram").groupBy("document_row", "item_row").agg(
        F.first("doc_id").alias("doc_id"), F.first("text_hash").alias("text_hash"), F.first("item_id").alias("item_id"), F.first("item_words").alias("item_words"),
        F.collect_list(F.struct("document_word", "item_word")).alias("places"),
    )

    @F.pandas_udf("array<struct<document_word: int, item_word: int, words: int>>")
    def tiled(column: pd.Series, item_words: pd.Series) -> pd.Series:
        def one(places, words):
            found = tiles([(p["document_word"], p["item_word"]) for p in places], min(size, words))
            return [dict(zip(("document_word", "item_word", "words"), t)) for t in found]

        return pd.Series([one(*x) for x in zip(column, item_words)], dtype=object)

    covered = F.expr("aggregate(tiles, 0, (sum, x) -> sum + x.words)") / F.col("item_words")
    return (
        pairs.withColumn("tiles", tiled("places", "item_words"))
        .select("doc_id", "text_hash", "item_id", covered.alias("coverage"), "tiles")
        .where(F.col("coverage") >= coverage)
    )


def clean_documents(documents: DataFrame, leaks: DataFrame) -> DataFrame:
    """The documents that ``leaks`` does not name."""
    # Written first, so that Spark sees how few they are before it moves any text.
    leaks = written(leaks.select(F.col("doc_id").alias("leak_id"), F.col("text_hash").alias("leak_hash")).distinct(), "leaks")
    same = documents["doc_id"].eqNullSafe(leaks["leak_id"]) & (F.xxhash64(documents["text"]) == leaks["leak_hash"])
    return documents.join(leaks, same, "left_anti")
