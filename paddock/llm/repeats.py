"""Passages that occur in more than one place, found by hashing their lines.

Texts are cut into units: lines, and sentences within a line, since passages
are often pasted into the middle of a paragraph. Units are normalised and
hashed. The first occurrence of each digest stays; the others are repeats.
A whole line that repeats an earlier line counts at any length. Sentences count
where neighbouring repeats join into a long passage, so that stock phrases stay
in the lines that use them.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import tokens
from .store import written

# Words in the shortest passage of repeated sentences. Shorter lines must repeat as a whole.
PASSAGE_WORDS = 25


UNIT = "row long, doc_id long, whole boolean, word int, next_word int, digest long, check int, start int, end int"


def _spans(words: tokens.Words, ended: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, end and text of every unit, given how many units ended up to each byte."""
    owner = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    unit = ended[words.starts]
    changes = np.flatnonzero((unit[1:] != unit[:-1]) | (owner[1:] != owner[:-1])) + 1
    begins = np.concatenate([[0], changes])
    return begins, np.concatenate([changes, [len(unit)]]), owner[begins]


def _units(batches, passage_words: int):
    """Every sentence with words, and every line of fewer than ``passage_words``
    (whole). digest and check are independent hashes, 96 bits together."""
    for batch in batches:
        texts = batch["text"]
        for first, last in tokens.blocks(texts):
            words = tokens.hash_words(texts.slice(first, last - first), tokens.ALPHANUMERIC)
            if not len(words.starts):
                continue
            raw = words.raw
            stop = np.isin(raw, np.frombuffer(b".!?", np.uint8))
            blank = np.append(np.isin(raw[1:], np.frombuffer(b" \n\r\t", np.uint8)), True)
            sizes = np.array([0, *np.cumsum(tokens.byte_lengths(texts.slice(first, last - first)))])
            other = tokens.mix(words.hashes, 3)
            for whole, ends_here in ((False, (raw == 10) | (stop & blank)), (True, raw == 10)):
                begins, ends, row = _spans(words, np.cumsum(ends_here))
                if whole:
                    short = ends - begins < passage_words
                    begins, ends, row = begins[short], ends[short], row[short]
                digests = tokens.mix(tokens.sequence_hashes(words.hashes, begins, ends), int(whole))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["row"].take(pa.array(row + first)),
                        batch["doc_id"].take(pa.array(row + first)).cast(pa.int64()),
                        pa.array(np.full(len(row), whole)),
                        pa.array(begins - words.bounds[row], pa.int32()),
                        pa.array(ends - words.bounds[row], pa.int32()),
                        pa.array(digests.astype(np.int64)),
                        pa.array((tokens.sequence_hashes(other, begins, ends) >> np.uint64(32)).astype(np.uint32).astype(np.int32)),
                        pa.array(words.starts[begins] - sizes[row], pa.int32()),
                        pa.array(words.ends[ends - 1] - sizes[row], pa.int32()),
                    ],
                    ["row", "doc_id", "whole", "word", "next_word", "digest", "check", "start", "end"],
                )


def repeated_passages(documents: DataFrame, passage_words: int = PASSAGE_WORDS) -> DataFrame:
    """Every passage that occurs earlier, in another document or the same.

    Returns doc_id, start and end (UTF-8 byte offsets in the original text),
    n_words, and kept_doc_id, where the passage's first unit stays. The
    earliest occurrence is the one in the smallest doc_id (null last), then the
    first row, then the first place. Case, punctuation and spacing are ignored.
    A repeated row repeats its whole text, however short. Null and empty texts
    have no units, and an empty table has no passages.
    """
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    units = written(rows.mapInArrow(lambda batches: _units(batches, passage_words), UNIT), "units")
    rank = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row", "word")
    key = ["digest", "check"]
    kept = units.groupBy(*key).agg(F.min(rank).alias("kept"), F.count(F.lit(1)).alias("places")).where("places > 1")
    repeats = units.join(kept, key).where("not (row = kept.row and word = kept.word)")
    # A sentence that starts where the last repeat ended continues its passage.
    by_place = Window.partitionBy("row", "whole").orderBy("word")
    starts = F.col("whole") | F.coalesce(F.lag("next_word").over(by_place) != F.col("word"), F.lit(True))
    passages = repeats.withColumn("starts", starts.cast("int")).withColumn("passage", F.sum("starts").over(by_place))
    found = (
        passages.groupBy("row", "whole", "passage")
        .agg(
            F.first("doc_id").alias("doc_id"), F.min("start").alias("start"), F.max("end").alias("end"),
            (F.max("next_word") - F.min("word")).cast("long").alias("n_words"),
            F.min_by(F.col("kept.doc_id"), "word").alias("kept_doc_id"),
        )
        .where(F.col("whole") | (F.col("n_words") >= passage_words))
    )
    # The sentences of a repeated line are repeats too, so a line lies inside a long passage or apart from all.
    covered = F.max(F.when(~F.col("whole"), F.col("end"))).over(Window.partitionBy("row").orderBy("start", "whole"))
    return (
        found.withColumn("covered", covered)
        .where("not whole or covered is null or covered < end")
        .select("doc_id", "start", "end", "n_words", "kept_doc_id")
    )


def without_passages(documents: DataFrame, passages: DataFrame) -> DataFrame:
    """The documents with the passages cut out of ``text``, and ``removed``, the
    (start, end) offsets that were cut. Needs distinct doc_ids; rows without an
    id are left as they are."""
    cuts = passages.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("removed"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        def one(text, removed):
            if text is None or removed is None or not len(removed):
                return text
            raw, kept, at = text.encode("utf-8"), [], 0
            for span in removed:
                kept.append(raw[at : span["start"]])
                at = span["end"]
            return b"".join([*kept, raw[at:]]).decode("utf-8")

        return pd.Series([one(t, s) for t, s in zip(texts, spans)], dtype=object)

    return documents.drop("removed").join(cuts, "doc_id", "left").withColumn("text", cut("text", "removed"))
