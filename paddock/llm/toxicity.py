"""Toxicity by compression: which dictionary shortens a text more?

Two zstandard dictionaries are built from labelled text: one of ordinary
words, and one that adds the words and word beginnings that set toxic documents
apart. A text is compressed window by window with both. Ordinary windows come
out equally long; a window that repeats toxic wording comes out shorter with
the second. A calibrated logistic curve turns these savings into a score.

A short word saves less than a byte in plain text. So every letter is first
spread over SPREAD bytes that depend on the word up to there. Only wording that
a dictionary holds from its first letter on then makes a window shorter.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Labelled documents of each class that the dictionaries are trained on, and
# the longest text among them, in characters.
SAMPLE_ROWS = 2000
SAMPLE_CHARS = 20_000
# Words that are compressed together.
WINDOW = 50
SPREAD = 3
# Letters in the shortest and longest word beginning that is learnt; shorter words are learnt whole.
BEGINNING = (4, 8)
ORDINARY_WORDS = 300
# Standard errors by which a word or beginning must be more common in toxic documents.
DISTINCTIVE = 5.0
# Score from which a document counts as toxic.
REJECT = 0.7

_TO_SPACE = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256))


def _plain(text: str | None) -> bytes:
    """Lower-case words between single spaces."""
    return b" ".join([b"", *(text or "").lower().encode("utf-8", "replace").translate(_TO_SPACE).split(), b""])


@lru_cache(1 << 16)
def _spread(word: bytes) -> bytes:
    """SPREAD bytes for each letter, from a checksum of the word up to it."""
    so_far, out = 0, bytearray()
    for i in range(len(word)):
        so_far = zlib.crc32(word[i : i + 1], so_far)
        out += so_far.to_bytes(4, "little")[:SPREAD]
    return bytes(out)


def _beginnings(words: list[bytes]) -> set[bytes]:
    """Whole words, which end in a space, and their beginnings."""
    shortest, longest = BEGINNING
    return {part for w in set(words) for part in (w + b" ", *(w[:n] for n in range(shortest, min(longest, len(w)) + 1)))}


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters.from_level(
        3, strategy=zstandard.STRATEGY_BTOPT, min_match=4, window_log=14, hash_log=13, chain_log=13, search_log=4, target_length=32,
        write_content_size=0, write_checksum=0, write_dict_id=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


@dataclass
class ToxicityModel:
    """Both dictionaries and the calibration."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def __getstate__(self):
        return {k: v for k, v in self.__dict__.items() if k != "_compressors"}

    @cached_property
    def _compressors(self):
        # Ordinary wording ends both dictionaries, so it is equally near in each.
        return _compressor(self.ordinary), _compressor(self.toxic + self.ordinary)

    def savings(self, text: str | None) -> np.ndarray:
        """Bytes that the toxic dictionary saves in each window of the whole text."""
        words = [_spread(w + b" ") for w in _plain(text).split()]
        ordinary, toxic = (c.compress for c in self._compressors)
        windows = (b"".join(words[i : i + WINDOW]) for i in range(0, len(words), WINDOW))
        return np.array([len(ordinary(w)) - len(toxic(w)) for w in windows] or [0])

    def features(self, text: str | None) -> list[float]:
        saved = self.savings(text)
        total = float(saved[saved > SPREAD].sum())
        return [1.0, math.log1p(total), 10 * total / (WINDOW * (len(saved) + 0.5))]

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, float(np.dot(self.weights, self.features(text)))))))


def _without_copies(texts: list[str | None]) -> list[list[bytes]]:
    """The words of each text of which most runs of three words are new."""
    seen, kept = set(), []
    for text in texts:
        words = _plain(text).split()
        runs = {hash(tuple(words[i : i + 3])) for i in range(max(1, len(words) - 2))}
        if len(runs & seen) <= 0.3 * len(runs):
            kept.append(words)
            seen |= runs
    return kept


def _calibrate(features: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Ridge logistic regression by Newton's method."""
    weights = np.zeros(features.shape[1])
    penalty = np.diag([1e-3] + [1e-1] * (features.shape[1] - 1))
    for _ in range(25):
        chance = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (toxic - chance) - penalty @ weights
        curve = (features * (chance * (1 - chance))[:, None]).T @ features + penalty
        weights = weights + np.linalg.solve(curve, slope)
    return tuple(float(w) for w in weights)


def train(toxic: list[str | None], ordinary: list[str | None]) -> ToxicityModel:
    """Train on texts of both classes. Without toxic texts every score is 0."""
    bad, good = _without_copies(toxic), _without_copies(ordinary)
    in_bad, in_good = (Counter(part for words in x for part in _beginnings(words)) for x in (bad, good))
    everywhere = len(bad) + len(good)

    def excess(word: bytes) -> float:
        rate = (in_bad[word] + in_good[word]) / everywhere
        return (in_bad[word] - rate * len(bad)) / math.sqrt(rate * (1 - rate) * len(bad) * len(good) / everywhere + 1e-9)

    found = {w: excess(w) for w, n in in_bad.items() if n > 2} if good else {}
    marks: list[bytes] = []
    chosen: set[bytes] = set()
    taken: set[bytes] = set()  # all beginnings of marks
    for part in sorted((w for w, x in found.items() if x > DISTINCTIVE), key=lambda w: (-found[w], -len(w), w)):
        starts = {part[:n] for n in range(1, len(part) + 1)}
        if part not in taken and starts.isdisjoint(chosen):
            marks.append(part)
            chosen.add(part)
            taken |= starts
    words = Counter(w for x in good for w in set(x))
    common = [w + b" " for w, _ in sorted(words.items(), key=lambda x: (x[1], x[0]))[-ORDINARY_WORDS:]]
    # The most telling wording comes last, where it is cheapest to refer to.
    model = ToxicityModel(*(b"".join(map(_spread, x)) + b" " * 8 for x in (common, marks[::-1])))
    if not marks:
        model.weights = (-30.0, 0.0, 0.0)
        return model
    features = np.array([model.features(t) for t in [*toxic, *ordinary]])
    model.weights = _calibrate(features, np.array([1.0] * len(toxic) + [0.0] * len(ordinary)))
    return model


def fit(documents: DataFrame, labels: DataFrame, rows: int = SAMPLE_ROWS, chars: int = SAMPLE_CHARS) -> ToxicityModel:
    """Train on at most ``rows`` labelled documents of each class, of at most
    ``chars`` characters, picked by a hash of their id."""
    texts = documents.where(F.length("text") <= chars).select("doc_id", "text")
    pick = labels.where("doc_id is not null").select("doc_id", "toxic").distinct()
    samples = []
    for toxic in (1, 0):
        # A few more than needed, as some labelled documents may be missing or too long.
        ids = pick.where(F.col("toxic") == toxic).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows + rows // 4)
        found = texts.join(F.broadcast(ids), "doc_id").orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(rows)
        samples.append([r["text"] for r in found.select("text").collect()])
    return train(*samples)


def scored(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, 0 to 1, from the whole text of each row. Null and empty
    texts are scored like a text without toxic wording. A column named score
    is replaced."""
    shared = documents.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return texts.map(shared.value.score, na_action=None).astype(float)

    return documents.withColumn("score", score("text"))
