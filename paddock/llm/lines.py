"""Lines that say nearly the same, and which of them stay.

Equal lines (after normalising) count once. Each distinct line gets a MinHash
sketch: the least of its words' hashes under 32 hash functions. Two lines agree
in each of them with a chance equal to the share of words they have in common,
so lines that agree in any of 40 sets of four are candidates. The edit distance
confirms each link, and one line of every connected group stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .graph import components
from .store import written

# Shorter lines only match exact copies: one other word changes what they say.
FUZZY_WORDS = 5
# Groups of 16 hash functions; each gives 20 sets of four.
PLANES = 2
# Hash functions in which candidates may differ by their last two bits. Lines
# with a quarter of their words replaced differ in 10 of 32, unrelated ones in 20.
DIFFERENT = 16
# Edits that two similar lines may need, as a share of the longer one.
EDITS = 0.2

# Products in the field of four elements, where addition is exclusive or.
_TIMES = ((0, 0, 0, 0), (0, 1, 2, 3), (0, 2, 3, 1), (0, 3, 1, 2))


def _sets_of_four() -> list[list[int]]:
    """Hash functions that must agree together: the straight lines of planes of
    4 x 4 points. Any two sets share one function at most, so that each set is
    nearly a chance of its own."""
    rising = [[4 * x + (_TIMES[slope][x] ^ start) for x in range(4)] for slope in range(4) for start in range(4)]
    upright = [[4 * x + y for y in range(4)] for x in range(4)]
    return [[16 * plane + point for point in points] for plane in range(PLANES) for points in rising + upright]


def _lines(documents: DataFrame) -> DataFrame:
    """(row, doc_id, line, plain): plain has lower-case words between single spaces."""
    split = documents.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", F.posexplode(F.split("text", "\n")).alias("line", "plain")
    )
    plain = F.trim(F.regexp_replace(F.lower("plain"), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))
    return split.where(F.col("plain").rlike(r"[0-9A-Za-z]|[^\x00-\x7F]")).withColumn("plain", plain)


def _sketches(lines: DataFrame) -> DataFrame:
    """(digest, length, sketch, keys) of each distinct line: the last two bits of
    its least hashes, and a key for each set of four."""
    words = lines.select("digest", F.length("plain").alias("length"), F.split("plain", " ").alias("words"))
    words = words.where(F.size("words") >= FUZZY_WORDS).select("digest", "length", F.explode("words").alias("word"))
    words = words.select("digest", "length", F.xxhash64("word").alias("word"))
    functions = range(16 * PLANES)
    least = words.groupBy("digest", "length").agg(*[F.min(F.xxhash64("word", F.lit(k))).alias(f"least{k}") for k in functions])
    sketch = " | ".join(f"shiftleft(least{k} & 3L, {2 * k})" for k in functions)
    keys = [F.xxhash64(F.lit(n), *[f"least{k}" for k in four]) for n, four in enumerate(_sets_of_four())]
    return least.select("digest", "length", F.expr(sketch).alias("sketch"), F.array(*keys).alias("keys"))


def _buckets(sketches: DataFrame) -> DataFrame:
    """(key, digest, length, sketch, hub): distinct lines that share a key with
    others, and one line of each such bucket, its hub."""
    entries = sketches.select("digest", "length", "sketch", F.explode("keys").alias("key"))
    hubs = entries.groupBy("key").agg(F.min(F.struct("digest", "length", "sketch")).alias("hub"), F.count(F.lit(1)).alias("members"))
    return entries.join(hubs.where("members > 1").drop("members"), "key")


def _may_match(a: str, b: str) -> F.Column:
    """Whether lines of these lengths and sketches can be similar."""
    bits = f"({a}sketch ^ {b}sketch)"
    return F.expr(f"""abs({a}length - {b}length) <= {EDITS} * greatest({a}length, {b}length)
        and bit_count(({bits} | shiftrightunsigned({bits}, 1)) & {0x5555555555555555}L) <= {DIFFERENT}""")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) of digests whose texts need few edits. Most need very
    few, which a narrow search finds sooner."""
    sides = pairs.distinct().join(texts.toDF("a", "a_text"), "a").join(texts.toDF("b", "b_text"), "b")
    allowed = f"cast({EDITS} * greatest(length(a_text), length(b_text)) as int)"
    near = f"levenshtein(a_text, b_text, {allowed} div 10) >= 0 or levenshtein(a_text, b_text, {allowed}) >= 0"
    return sides.where(near).select("a", "b")


def _links(buckets: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar lines.

    Every line is compared with its bucket's hub first. Only a line unlike the
    hub is compared with the others, so many copies of one line give as many
    links and not all their pairs.
    """
    others = buckets.where("digest <> hub.digest")
    spokes = others.where(_may_match("", "hub."))
    links = written(_confirmed(spokes.select(F.col("hub.digest").alias("a"), F.col("digest").alias("b")), texts), "hub_links")
    linked = (F.col("hub.digest") == links["a"]) & (F.col("digest") == links["b"])
    rest = others.join(links, linked, "left_anti").selectExpr("key", "digest as a", "length as a_length", "sketch as a_sketch")
    pairs = rest.join(others, "key").where((F.col("a") != F.col("digest")) & _may_match("a_", ""))
    return links.unionByName(_confirmed(pairs.select(F.least("a", "digest").alias("a"), F.greatest("a", "digest").alias("b")), texts))


def repeated_lines(documents: DataFrame) -> DataFrame:
    """Every line that repeats an earlier one, exactly or nearly.

    Returns doc_id, line (from 0), group (a digest shared by the lines of a
    connected group), kept_doc_id and kept_line, the occurrence that stays: the
    one in the smallest doc_id (null last), then the first. Case, punctuation
    and spacing are ignored; lines without words are left alone. Null texts
    have no lines. A repeated row repeats all its lines.
    """
    digest = F.xxhash64("plain", F.length("plain")).alias("digest")
    lines = written(_lines(documents).withColumn("digest", digest), "lines")
    buckets = written(_buckets(written(_sketches(lines), "line_sketches")), "line_buckets")
    texts = lines.select("digest", "plain").join(buckets.select("digest").distinct(), "digest")
    groups = components(_links(buckets, written(texts.dropDuplicates(["digest"]), "near_texts")))

    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "line")
    distinct = lines.groupBy("digest").agg(F.min(place).alias("kept"), F.count(F.lit(1)).alias("places"))
    grouped = distinct.join(groups.toDF("digest", "root"), "digest", "left").withColumn("group", F.coalesce("root", "digest"))
    kept = grouped.groupBy("group").agg(F.min("kept").alias("kept"), F.sum("places").alias("places")).where("places > 1")
    members = grouped.select("digest", "group").join(kept, "group")
    return lines.join(members, "digest").where("not (row = kept.row and line = kept.line)").select(
        "doc_id", "line", "group", F.col("kept.doc_id").alias("kept_doc_id"), F.col("kept.line").alias("kept_line")
    )
