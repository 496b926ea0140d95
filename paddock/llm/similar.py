"""Documents whose sets of word runs overlap almost entirely.

Two documents link when the Jaccard similarity of their distinct word n-grams
reaches a threshold. The join is exact, and its steps are:

1. Copies of a set count once, under a 128-bit digest of the set.
2. Hashing deals the n-grams to parts, a few more than the n-grams in which two
   similar sets can differ. So such sets have whole parts in common, and they
   meet under the largest of these. Sets that merely share some n-grams seldom
   have a whole part in common, however many documents there are.
3. Within an index entry, an upper bound on the overlap, taken from counts by
   hash bin, discards most pairs. What is left joins into small clusters.
4. Each cluster's whole sets meet in one task and are compared in full. A large
   cluster is dealt to several tasks, each with the cluster's hub. Only sets
   that are not linked with the hub then meet the rest of the cluster.

Steps 3 and 4 return spanning links, never all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import tokens
from .graph import components
from .store import histogram, written

BUCKETS = 1 << 20
# Least and greatest number of hash bins of the overlap bound, and how many
# n-grams a bin holds in between. Fuller bins tell large sets apart no more.
BINS = (64, 4096)
BIN_FILL = 4
# Rows that are compared with one another at once.
BLOCK = 512


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, list[np.ndarray]]]:
    """Per block of rows: its first row and each row's sorted distinct n-grams."""
    texts = batch["text"]
    for first, last in tokens.blocks(texts):
        grams, bounds = tokens.shingles(tokens.hash_words(texts.slice(first, last - first), tokens.SPACED), size)
        rows = []
        for i in range(last - first):
            own = np.sort(grams[bounds[i] : bounds[i + 1]])
            rows.append(own[np.concatenate([[True], own[1:] != own[:-1]])] if len(own) else own)
        yield first, rows


def _digest(grams: np.ndarray) -> bytes:
    """A 128-bit name for a set."""
    return np.array([tokens.mix(grams, seed).sum(dtype=np.uint64) for seed in (1, 2)], np.uint64).tobytes()


def _width(size: int) -> int:
    """Hash bins of a set of this size: a power of two, so that more bins fold into fewer."""
    return min(max(BINS[0], 1 << (int(size) // BIN_FILL).bit_length()), BINS[1])


def _packed(grams: np.ndarray) -> bytes:
    """Counts by hash bin, in one byte each if they fit, else in four."""
    width = _width(len(grams))
    counts = np.bincount((grams % np.uint64(width)).astype(np.int64), minlength=width)
    return counts.astype(np.uint8 if counts.max() < 256 else np.uint32).tobytes()


def _unpacked(bins: bytes, size: int) -> np.ndarray:
    return np.frombuffer(bins, f"u{len(bins) // _width(size)}").astype(np.uint32)


def _differing(total: int, percent: int) -> int:
    """The most n-grams that only one of two similar sets has, if their sizes add up to ``total``."""
    return total * (100 - percent) // (100 + percent)


def _index_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys of which two similar sets share at least one.

    Every n-gram that only one set has spoils one part. Both sets rank their
    parts alike, so the first part that they share stands behind spoilt ones
    only. The number of parts depends on the size, up to the next power of two;
    a set that can be similar to one above that power is also dealt like it.
    """
    size, keys = len(grams), [np.zeros(0, np.uint64)]
    largest = 100 * size // percent
    for level in range(size.bit_length(), largest.bit_length() + 1):
        top = (1 << level) - 1
        differing = _differing(size + min(largest, top), percent)
        if not differing:
            continue
        parts = _differing(2 * top, percent) + 1
        part = (tokens.mix(grams, level) % np.uint64(parts)).astype(np.int64)
        content = tokens.mix(np.arange(parts), level)
        np.add.at(content, part, tokens.mix(grams, 3))
        keys.append(content[np.lexsort((content, -np.bincount(part, minlength=parts)))[: differing + 1]])
    return np.concatenate(keys)


def _forest(links: Iterator[tuple[int, np.ndarray]], rows: int) -> list[tuple[int, int]]:
    """A spanning forest of the graph given as each row's linked rows."""
    label, edges = np.arange(rows), []
    for i, others in links:
        fresh = others[label[others] != label[i]]
        found, first = np.unique(label[fresh], return_index=True)
        edges += [(i, int(j)) for j in fresh[first]]
        if len(found):
            label[np.isin(label, found)] = label[i]
    return edges


def _may_link(sizes: np.ndarray, bins: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    widths = np.array([len(x) for x in bins])
    # Per width, the rows with at least so many bins, folded to that width.
    at = {w: np.flatnonzero(widths >= w) for w in np.unique(widths)}
    folded = {w: np.stack([bins[i].reshape(-1, w).sum(0, dtype=np.uint32) for i in rows]) for w, rows in at.items()}
    for i in range(len(sizes) - 1):
        later = np.arange(i + 1, len(sizes))
        later = later[100 * np.minimum(sizes[i], sizes[later]) >= percent * np.maximum(sizes[i], sizes[later])]
        common, found = np.minimum(widths[i], widths[later]), []
        for w in np.unique(common):
            others, rows = later[common == w], folded[w]
            overlap = np.minimum(rows[np.searchsorted(at[w], i)], rows[np.searchsorted(at[w], others)]).sum(1)
            found.append(others[(100 + percent) * overlap >= percent * (sizes[i] + sizes[others])])
        yield i, np.concatenate(found) if found else later


def _do_link(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    sizes = np.array([len(x) for x in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(token, kind="stable")
    posted, bounds = owner[order], np.concatenate([[0], np.cumsum(np.bincount(token))])
    at = np.concatenate([[0], np.cumsum(sizes)])
    for i in range(len(sets) - 1):
        own = token[at[i] : at[i + 1]]
        own = own[bounds[own + 1] - bounds[own] > 1]
        overlap = np.bincount(np.concatenate([posted[bounds[t] : bounds[t + 1]] for t in own]) if len(own) else own, minlength=len(sets))
        yield i, i + 1 + np.flatnonzero((100 + percent) * overlap[i + 1 :] >= percent * (sizes[i] + sizes[i + 1 :]))


def _groups(batches: Iterator[pa.RecordBatch], key: list[str]) -> Iterator[dict[str, list]]:
    """Consecutive rows of equal keys, also across batches."""
    held: dict[str, list] = {}
    last = None
    # Few rows at a time become Python objects, as they may hold large sets.
    for batch in (part.slice(i, BLOCK) for part in batches for i in range(0, len(part), BLOCK)):
        columns = {name: batch[name].to_pylist() for name in batch.schema.names}
        keys = list(zip(*(columns[k] for k in key)))
        start = 0
        for i in range(len(keys) + 1):
            if i < len(keys) and keys[i] == last:
                continue
            if i > start:
                for name, values in columns.items():
                    held.setdefault(name, []).extend(values[start:i])
            if i < len(keys):
                if held:
                    yield held
                held, last, start = {}, keys[i], i
    if held:
        yield held


def _links(rows: DataFrame, group: str, find: Callable[[dict[str, list]], Iterator[tuple[int, np.ndarray]]]) -> DataFrame:
    """Links (a, b) that connect, within each group, all sets that ``find`` links.

    ``rows`` has the group, its number of members and its hub (any one of its
    sets), set, and what ``find`` needs. A large group is dealt to parts of
    about BLOCK rows, and its hub to all of them. Whatever a part connects with
    the hub is connected. Only the other sets have to meet the whole group.
    """
    schema = f"{group} {dict(rows.dtypes)[group]}, a binary, b binary"
    kind = {"bigint": pa.int64(), "binary": pa.binary()}[dict(rows.dtypes)[group]]

    def compared(batches):
        edges, apart = set(), []
        for held in _groups(batches, [group, "part"]):
            names = held["set"]
            forest = _forest(find(held), len(names)) if len(names) > 1 else []
            edges |= {(names[i], names[j]) for i, j in forest}
            if held["parts"][0] > 1:
                root = np.arange(len(names))
                for i, j in forest:
                    root[root == root[j]] = root[i]
                apart += [(held[group][0], names[i]) for i in np.flatnonzero(root != root[names.index(held["hub"][0])])]
        found = [(None, *edge) for edge in edges] + [(*one, None) for one in apart]
        kinds = (kind, pa.binary(), pa.binary())
        yield pa.RecordBatch.from_arrays([pa.array([row[k] for row in found], kinds[k]) for k in range(3)], [group, "a", "b"])

    def met(dealt: DataFrame) -> DataFrame:
        dealt = dealt.repartition(group, "part").sortWithinPartitions(group, "part")
        return written(dealt.mapInArrow(compared, schema), "links")

    def dealt_to(parts: str) -> F.Column:
        return F.pmod(F.xxhash64("set"), F.col(parts)).cast("int")

    rows = rows.withColumn("parts", F.ceil(F.col("members") / BLOCK).cast("int"))
    all_parts = F.sequence(F.lit(0), F.col("parts") - 1)
    first = met(rows.withColumn("part", F.explode(F.when(F.col("set") == F.col("hub"), all_parts).otherwise(F.array(dealt_to("parts"))))))
    links, apart = first.where("b is not null").select("a", "b"), first.where("b is null").select(group, F.col("a").alias("set"))
    if apart.isEmpty():
        return links
    # Each part of the sets apart from their hub meets each part of the group.
    counted = apart.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("apart_parts"))
    again = rows.join(counted, group).join(apart.withColumn("apart", F.lit(True)), [group, "set"], "left")
    as_member = F.transform(F.sequence(F.lit(0), F.col("apart_parts") - 1), lambda i: i * F.col("parts") + dealt_to("parts"))
    as_apart = F.transform(all_parts, lambda i: dealt_to("apart_parts") * F.col("parts") + i)
    places = F.when(F.col("apart"), F.array_union(as_member, as_apart)).otherwise(as_member)
    # Parts are now compared without a hub, like groups of their own.
    second = met(again.withColumn("part", F.explode(places)).withColumn("parts", F.lit(1)))
    return links.unionByName(second.select("a", "b"))


def similar_documents(documents: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by n-gram similarity, directly or through others.

    Returns one row per input row: doc_id, text_hash (xxhash64 of the text),
    n_shingles (distinct n-grams), set_digest, and component_id, the least
    doc_id that links reach.

    Words are separated by white space, with A-Z in lower case. A text shorter
    than ``shingle`` words is one n-gram. Null and empty texts have none and
    link with nothing. Repeated rows each get their own result. A null doc_id
    never names a component unless all of its documents lack one.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))

    def describe(batches):
        for batch in batches:
            for first, rows in _sets(batch, shingle):
                keys = [_index_keys(x, percent).astype(np.int64) for x in rows]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["doc_id"].slice(first, len(rows)).cast(pa.int64()),
                        batch["text_hash"].slice(first, len(rows)),
                        pa.array([len(x) for x in rows], pa.int64()),
                        pa.array([_digest(x) if len(x) else None for x in rows], pa.binary()),
                        pa.array([_packed(x) for x in rows], pa.binary()),
                        pa.array(keys, pa.list_(pa.int64())),
                    ],
                    ["doc_id", "text_hash", "n_shingles", "set", "bins", "keys"],
                )

    described = written(
        texts.mapInArrow(describe, "doc_id long, text_hash long, n_shingles long, set binary, bins binary, keys array<long>"),
        "described",
    )
    distinct = described.where("set is not null").select("set", "n_shingles", "bins", "keys").dropDuplicates(["set"])
    entries = distinct.select("set", F.explode("keys").alias("key"))
    # Near copies meet under many keys; of keys that hold the same sets one is enough.
    under_key = Window.partitionBy("key")
    held = [F.bit_xor(F.xxhash64("set", F.lit(seed))).over(under_key).alias(f"held{seed}") for seed in (1, 2)]
    members, hub = F.count(F.lit(1)).over(under_key).alias("members"), F.min("set").over(under_key).alias("hub")
    crowded = written(entries.select("key", "set", members, hub, *held).where("members > 1"), "shared_keys")
    enough = crowded.groupBy("members", "held1", "held2").agg(F.min("key").alias("key")).select("key")
    sizes = distinct.select("set", "n_shingles", "bins")
    met = crowded.drop("held1", "held2").join(enough, "key").join(sizes, "set")

    def bounded(rows):
        bins = [_unpacked(x, size) for x, size in zip(rows["bins"], rows["n_shingles"])]
        return _may_link(np.array(rows["n_shingles"]), bins, percent)

    candidates = components(_links(met, "key", bounded))
    clusters = candidates.withColumnsRenamed({"node": "set", "root": "cluster"})
    clusters = written(clusters.join(clusters.groupBy("cluster").agg(F.count(F.lit(1)).alias("members")), "cluster"), "clusters")

    # A bitmap of fixed size keeps most other texts out of the shuffle.
    wanted = context.broadcast(
        histogram(clusters.select("set"), lambda b: iter([tokens.mix(_leading(b["set"].to_pylist()), 5)]), BUCKETS) > 0
    )

    def whole(batches):
        for batch in batches:
            for _, rows in _sets(batch, shingle):
                names = [_digest(x) for x in rows if len(x)]
                kept = wanted.value[(tokens.mix(_leading(names), 5) >> np.uint64(44)).astype(np.int64)]
                rows = [x for x in rows if len(x)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([n for n, k in zip(names, kept) if k], pa.binary()), pa.array([x.tobytes() for x, k in zip(rows, kept) if k], pa.binary())],
                    ["set", "grams"],
                )

    sets = texts.select("text").mapInArrow(whole, "set binary, grams binary").join(clusters, "set").dropDuplicates(["set"])

    def compared(rows):
        return _do_link([np.frombuffer(x, np.uint64) for x in rows["grams"]], percent)

    linked = components(_links(sets.withColumn("hub", F.col("cluster")), "cluster", compared))
    smallest = described.where("set is not null").groupBy("set").agg(F.min("doc_id").alias("least"))
    named = smallest.join(linked.withColumnRenamed("node", "set"), "set", "left").withColumn("root", F.coalesce("root", "set"))
    names = named.groupBy("root").agg(F.min("least").alias("component_id"))
    result = described.select("doc_id", "text_hash", "n_shingles", "set").join(named.select("set", "root").join(names, "root"), "set", "left")
    return result.select(
        "doc_id", "text_hash", "n_shingles", F.lower(F.hex("set")).alias("set_digest"),
        F.when(F.col("set").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
    )


def _leading(names: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(names), np.uint64)[::2]


def one_of_each(documents: DataFrame, groups: DataFrame) -> DataFrame:
    """The documents without those that ``groups`` links to a smaller doc_id.

    Of rows with equal id and text one stays. A document without an id gives
    way to one that has an id; near copies among documents that all lack one
    stay, as nothing tells which is first.
    """
    marks = groups.groupBy("doc_id", "text_hash").agg(
        F.bool_and(~F.col("doc_id").eqNullSafe(F.col("component_id"))).alias("extra"), (F.count(F.lit(1)) > 1).alias("repeated")
    )
    marks = written(marks.where("extra or repeated").toDF("marked_id", "marked_hash", "extra", "repeated"), "marks")

    def marked(which: DataFrame, how: str) -> DataFrame:
        same = documents["doc_id"].eqNullSafe(which["marked_id"]) & (F.xxhash64(documents["text"]) == which["marked_hash"])
        return documents.join(which, same, how)

    single = marked(marks, "left_anti")
    repeated = marked(marks.where("repeated and not extra"), "left_semi").dropDuplicates(["doc_id", "text"])
    return single.unionByName(repeated)
